"""Word-topic jobs: tokenizing, counting, piece lengths and content routing.

A value is split on ',' with trailing empty pieces dropped (Java's
``String.split``); an empty value gives one empty piece and a value of commas
only gives none.  NULL values give nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.functions.text import split_dropping_trailing, trim_control, utf16_length
from rillet.session import configure
from rillet.sources.tables import read_table, record_text, topic_records

ROUTE_MARKER = "stream"


def word_records(spark: SparkSession, data_dir: str) -> DataFrame:
    configure(spark)
    return topic_records(read_table(spark, data_dir, "word_records"))


def pieces(records: DataFrame) -> DataFrame:
    """``partition, offset, position (1-based), piece`` for every raw piece."""
    parts = split_dropping_trailing(record_text("value"))
    return records.where(F.col("value").isNotNull()).select(
        "partition", "offset", F.posexplode(parts).alias("_pos", "piece")
    ).select("partition", "offset", (F.col("_pos") + 1).cast("int").alias("position"), "piece")


def tokens(records: DataFrame, lower: bool = False) -> DataFrame:
    """Pieces trimmed of characters up to U+0020; lower-cased first if asked."""
    p = pieces(records)
    word = F.lower(F.col("piece")) if lower else F.col("piece")
    return p.select("partition", "offset", "position", trim_control(word).alias("token"))


def count_words(records: DataFrame, lower: bool = True) -> DataFrame:
    """Occurrences per word; a hash aggregate with map-side combine, so a hot
    word is pre-counted in every task before the shuffle."""
    return tokens(records, lower).groupBy(F.col("token").alias("word")).agg(F.count(F.lit(1)).alias("count"))


def word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lower-cased word counts over the whole topic, one bounded run."""
    return count_words(word_records(spark, data_dir), lower=True)


def word_count_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the word topic as a stream, keep the counts in the state store and
    upsert changed counts each micro-batch; returns the result table after
    the topic is consumed."""
    from rillet.session import new_work_path
    from rillet.streaming.jobs import run_until_done, table_stream, word_count_stream_job
    from rillet.streaming.sinks import KeyedTable

    configure(spark)
    root = new_work_path(spark, "word_count_stream")
    table = KeyedTable(spark, f"{root}/table", ["word"])
    run_until_done(word_count_stream_job(table_stream(spark, data_dir, "word_records"), table, f"{root}/checkpoint"))
    return table.current().select("word", "count")


def word_counts_exactly_once(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the topic from the earliest offset into a serving hash of
    case-sensitive totals; returns the hash as (word, count)."""
    from rillet.session import new_work_path
    from rillet.streaming.jobs import run_until_done, table_stream, word_hash_job
    from rillet.streaming.sinks import HashTable

    configure(spark)
    root = new_work_path(spark, "word_counts_exactly_once")
    store = HashTable(spark, f"{root}/hash")
    run_until_done(word_hash_job(table_stream(spark, data_dir, "word_records"), store, f"{root}/checkpoint"))
    return store.read().select(F.col("field").alias("word"), F.col("value").cast("bigint").alias("count"))


def case_sensitive_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The bounded form of ``word_counts_exactly_once``."""
    return count_words(word_records(spark, data_dir), lower=False)


def word_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    return tokens(word_records(spark, data_dir), lower=False)


def token_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw pieces (no trimming) with their length in UTF-16 code units."""
    p = pieces(word_records(spark, data_dir))
    return p.select("partition", "offset", "position", "piece", utf16_length("piece").alias("length"))


def content_partition(marker: str = ROUTE_MARKER):
    """0 when the lower-cased value contains the marker, else 1 (also NULL)."""
    text = F.lower(record_text("value"))
    return F.when(F.coalesce(text.contains(marker.lower()), F.lit(False)), F.lit(0)).otherwise(F.lit(1))


def topic_content_route(spark: SparkSession, data_dir: str) -> DataFrame:
    r = word_records(spark, data_dir)
    return r.select("partition", "offset", "key", "value", content_partition().alias("partition_out"))
