"""From raw documents to token ids in five stages.

Each stage reads what the one before it wrote: toxic documents go, then exact
copies, then near copies; the rest is mixed to the sources' target weights and
encoded.  All stages but the last return the columns of the documents.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from rillet.llm import bpe, exact_dedup, mixing, simhash, toxicity
from rillet.session import new_work_path
from rillet.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return toxicity.drop_toxic(docs, read_table(spark, sf_dir, "labels"))


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return exact_dedup.drop_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return simhash.drop_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return mixing.mix_sources(docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The columns of the documents but their text, with the token ``ids`` and
    the text ``decoded`` from them."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    return bpe.encode(docs, ranks).select("doc.*", "ids", "decoded")


STAGES = [
    ("toxicity", drop_toxic),
    ("exact copies", drop_copies),
    ("near copies", drop_near_copies),
    ("mix", mix),
    ("tokens", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the stored documents."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        path = new_work_path(spark, "stage-" + name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return STAGES[-1][1](spark, docs, sf_dir)
