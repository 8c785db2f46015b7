"""Exact duplicate removal with keyed streaming state.

Texts are equal when they are identical after lower-casing the letters A-Z.
A stream of narrow rows (digest, row id, content locator) feeds a keyed state
without expiry, kept on disk by RocksDB: for each digest it retains the row
that stays, where that row's text is stored, and how many rows arrived.  A hit,
that is a digest with more than one row, is confirmed on the full text before
a row counts as a copy, so equal digests of different texts lose nothing.

Null texts count as empty, and empty texts equal each other.  Of equal texts
the row with the largest id stays; of rows that repeat an id, the last one
stored.  Null ids rank below all others.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.session import new_work_path
from rillet.sources.tables import read_table

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def normalised(text: Column) -> Column:
    """The text with A-Z in lower case; other letters keep their case."""
    text = F.coalesce(text, F.lit(""))
    ascii_only = F.octet_length(text) == F.char_length(text)  # lower() is the faster of the two
    return F.when(ascii_only, F.lower(text)).otherwise(F.translate(text, ascii_uppercase, ascii_lowercase))


def stored(docs: DataFrame) -> DataFrame:
    """``docs`` as rows read from files, each of which has a lasting place.
    Rows that come from elsewhere are written to the shared work folder."""
    try:
        docs.select("_metadata.row_index")
        return docs
    except AnalysisException:
        path = new_work_path(docs.sparkSession, "dedup-input")
        docs.write.parquet(path)
        return docs.sparkSession.read.parquet(path)


def track(arrivals: DataFrame, checkpoint: str, state_partitions: int | None = None) -> None:
    """Fold a stream of ``(digest, seen)`` rows into the state at ``checkpoint``.

    ``seen`` is a struct that orders the rows of a digest, largest first to
    stay.  Call it again with the same checkpoint to take in what has arrived
    since; a run that was cut off resumes where it stopped.
    """
    spark = arrivals.sparkSession
    settings = {"spark.sql.streaming.stateStore.providerClass": ROCKSDB,
                "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",  # no megabytes set aside for each small store
                "spark.sql.streaming.stateStore.unloadOnCommit": "true"}  # nor memory held by stores that are done
    if state_partitions:
        settings["spark.sql.shuffle.partitions"] = str(state_partitions)
    before = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        folded = arrivals.groupBy("digest").agg(F.max("seen").alias("seen"), F.count(F.lit(1)).alias("n"))
        query = (folded.writeStream.format("noop").outputMode("update")
                 .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
        query.awaitTermination()
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def tracked(spark: SparkSession, checkpoint: str) -> DataFrame:
    """The state at ``checkpoint``: a row for each digest, with the retained
    ``seen`` and the number of rows ``n``."""
    state = spark.read.format("statestore").load(checkpoint)
    kept, count = state.schema["value"].dataType.names
    return state.select(F.col("key.digest").alias("digest"), F.col(f"value.`{kept}`").alias("seen"),
                        F.col(f"value.`{count}`").alias("n"))


def mark_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """A row for each row of ``docs``: the struct ``doc`` holds its columns, the
    struct ``dedup`` has ``keep_id``, ``group_size``, ``kept`` and
    ``text_sha256``.

    Texts are shuffled twice: to find the one of each digest that stays, and to
    meet it.  A digest with very many rows is split by adaptive execution.
    """
    spark = docs.sparkSession
    docs = stored(docs)
    place = F.struct(F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row"))
    text = normalised(F.col(text_col))
    seen = F.struct(F.col(id_col).alias("id"), place.alias("place"))

    intake = new_work_path(spark, "dedup-intake")
    docs.select(F.unhex(F.sha2(text, 256)).alias("digest"), seen.alias("seen")).write.parquet(intake)
    schema = spark.read.parquet(intake).schema
    checkpoint = new_work_path(spark, "dedup-state")
    track(spark.readStream.schema(schema).parquet(intake), checkpoint)

    hits = tracked(spark, checkpoint).where("n > 1")
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"), seen.alias("seen"),
                       F.unhex(F.sha2(text, 256)).alias("digest"))
    own_text = normalised(F.col("doc").getField(text_col))
    stay = (rows.join(hits.select(F.col("digest").alias("hit"), F.col("seen").alias("stays"), "n"),
                      F.col("digest") == F.col("hit"))
            .where(F.col("seen").eqNullSafe(F.col("stays")))
            .select("hit", "stays", "n", own_text.alias("stays_text")))
    found = rows.join(stay, F.col("digest") == F.col("hit"), "left")
    copy = F.coalesce(own_text == F.col("stays_text"), F.lit(False))
    return found.select(
        "doc",
        F.struct(
            F.when(copy, F.col("stays.id")).otherwise(F.col("seen.id")).alias("keep_id"),
            F.when(copy, F.col("n")).otherwise(F.lit(1)).cast("long").alias("group_size"),
            (~copy | F.col("seen").eqNullSafe(F.col("stays"))).alias("kept"),
            F.lower(F.hex("digest")).alias("text_sha256"),
        ).alias("dedup"),
    )


def drop_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that stay, with their columns."""
    return mark_duplicates(docs, id_col, text_col).where("dedup.kept").select("doc.*")


def document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each stored document: which copy of its text stays, how many rows
    share the text, and the digest of the text."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return mark_duplicates(docs).select("doc.doc_id", "dedup.keep_id", "dedup.group_size", "dedup.kept", "dedup.text_sha256")
