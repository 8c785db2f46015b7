"""Reading the stored tables, and the message-log record shape.

Message-log tables carry the standard columns of a Kafka source:
``key binary, value binary, topic string, partition int, offset bigint,
timestamp timestamp, timestampType int``.  A record is named by
``(topic, partition, offset)``; a redelivered record is a byte-identical copy.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

RECORD_ID_COLUMNS = ["topic", "partition", "offset"]


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one stored table ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def topic_records(records: DataFrame) -> DataFrame:
    """Keep each message-log record once.

    Redelivered copies are byte-identical, so any copy may stand for the
    record, and anything derived from a copy is identical too.  Jobs therefore
    call this on their narrow projection (the few fields they extract, plus
    the record id) rather than on raw values of several KB: the shuffle then
    carries only those fields, after map-side dropping of copies.  On a
    stream the caller adds a watermark first so the dedupe state stays bounded.
    """
    return records.dropDuplicates(RECORD_ID_COLUMNS)


def record_text(col: str | Column = "value") -> Column:
    """The record value decoded as UTF-8 text (NULL stays NULL)."""
    c = F.col(col) if isinstance(col, str) else col
    return c.cast("string")


def record_id(topic="topic", partition="partition", offset="offset") -> Column:
    """``topic_partition_offset``: an id that stays the same under replay."""
    return F.concat_ws("_", F.col(topic), F.col(partition).cast("string"), F.col(offset).cast("string"))
