"""Message-log sources: a broker stream, a partition-assigned read, and
typed rows from JSON or CSV values."""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.sources.tables import record_text


def topic_stream(
    spark: SparkSession, servers: str, topics: Sequence[str], starting: str = "latest",
    options: dict[str, str] | None = None,
) -> DataFrame:
    """Records of subscribed topics as a stream in the message-log shape
    (needs the Kafka connector on the classpath).  Offsets are tracked in the
    query checkpoint, so a restart resumes where the last batch ended."""
    r = (
        spark.readStream.format("kafka").option("kafka.bootstrap.servers", servers)
        .option("subscribe", ",".join(topics)).option("startingOffsets", starting)
    )
    for k, v in (options or {}).items():
        r = r.option(k, v)
    return r.load()


def assigned_partitions(records: DataFrame, topic: str, partitions: Sequence[int]) -> DataFrame:
    """Only the chosen partitions of one topic (on a broker, the ``assign``
    option; on stored records a filter the scan can push down)."""
    return records.where((F.col("topic") == F.lit(topic)) & F.col("partition").isin(*partitions))


def json_values(records: DataFrame, schema: str, keep: Sequence[str] = ("partition", "offset", "timestamp")) -> DataFrame:
    """Typed rows from JSON values matched by field name, plus record metadata."""
    parsed = F.from_json(record_text("value"), schema)
    return records.select(*keep, parsed.alias("_r")).select(*keep, "_r.*")


def csv_values(records: DataFrame, schema: str, sep: str = ",", keep: Sequence[str] = ("partition", "offset")) -> DataFrame:
    """Typed rows from CSV values (a malformed value gives NULL fields)."""
    parsed = F.from_csv(record_text("value"), schema, {"sep": sep, "mode": "PERMISSIVE"})
    return records.select(*keep, parsed.alias("_r")).select(*keep, "_r.*")


def key_partition(df: DataFrame, keys: Sequence[str], n: int) -> DataFrame:
    """Co-locate equal keys in ``n`` partitions (the parallelism of the next step)."""
    return df.repartition(n, *[F.col(k) for k in keys])
