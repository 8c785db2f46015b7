"""Keyed upsert tables and serving hashes on plain Parquet.

``KeyedTable`` stores the rows each micro-batch upserts (or deletes) under
their batch number, as one partition of a change table written with dynamic
partition overwrite.  The current table is the latest row per key over all
committed batches (``latest_per_key``), with deletes applied.  Every few batches
it is kept as a snapshot, so that a reader takes the newest snapshot and the
batches after it; ``compact`` writes one partitioned as the caller asks.

* A replayed batch overwrites only its own partition, and reads the snapshot
  that came before it: idempotent.
* Writing costs the size of the batch, and that of the table once in
  ``snapshot_every`` batches.
* Readers see only committed files (Spark's file commit protocol).
* A key whose partition column (e.g. its day) changes moves with its newest
  row; the snapshot lists it under the new value only.

A transactional table format (with ``MERGE INTO``) is the production choice
where it is installed; this table gives the same results with plain files.
"""

from __future__ import annotations

import uuid
from typing import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.errors import AnalysisException

from rillet.operators.keyed import latest_per_key

BATCH_COLUMN = "commit_batch"
DELETED_COLUMN = "is_deleted"


def read_if_there(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


class Versions:
    """Whole versions of a table, of which readers see the newest.

    Each version is written to a folder of its own.  Only when it is complete
    does a row in a small log name it, a single file that appears at once.  A run
    that fails leaves the version before it in place, and readers that have
    opened one keep it.  Old folders stay until their owner clears them."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def add(self, rows: DataFrame, number: int) -> None:
        folder = f"version-{number}-{uuid.uuid4().hex[:12]}"
        rows.write.parquet(f"{self.path}/{folder}")
        entry = self.spark.createDataFrame([(int(number), folder)], "number long, folder string")
        entry.coalesce(1).write.mode("append").parquet(f"{self.path}/log")

    def newest(self, before: int | None = None) -> tuple[int, DataFrame] | None:
        """The greatest number (below ``before``) and its version."""
        log = read_if_there(self.spark, f"{self.path}/log")
        if log is None:
            return None
        if before is not None:
            log = log.where(F.col("number") < before)
        number, folder = log.agg(F.max("number"), F.max_by("folder", F.struct("number", "folder"))).first()
        return None if folder is None else (number, self.spark.read.parquet(f"{self.path}/{folder}"))


class KeyedTable:
    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        order: Sequence[str] = (),
        partition_by: Sequence[str] = (),
        order_across_batches: bool = False,
        snapshot_every: int = 10,
    ):
        """``order`` breaks ties inside a batch; with ``order_across_batches``
        it decides across batches too (e.g. the greatest order time wins even
        if it arrived earlier), the batch number only breaking ties."""
        self.spark = spark
        self.path = path.rstrip("/")
        self.keys = list(keys)
        self.order = list(order)
        self.partition_by = list(partition_by)
        self.order_across_batches = order_across_batches
        self.snapshot_every = snapshot_every
        self.snapshots = Versions(spark, f"{self.path}/snapshots")

    @property
    def changes_path(self) -> str:
        return f"{self.path}/changes"

    def write(self, rows: DataFrame, batch_id: int, deleted: Column | None = None) -> None:
        """Upsert ``rows`` (deletes where ``deleted`` is true) as batch ``batch_id``."""
        out = rows.withColumn(DELETED_COLUMN, deleted if deleted is not None else F.lit(False)).withColumn(
            BATCH_COLUMN, F.lit(int(batch_id)).cast("bigint")
        )
        (
            out.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(BATCH_COLUMN)
            .parquet(self.changes_path)
        )
        if (int(batch_id) + 1) % self.snapshot_every == 0:
            self.snapshots.add(self._latest(int(batch_id) + 1), int(batch_id))

    def changes(self) -> DataFrame | None:
        found = read_if_there(self.spark, self.changes_path)
        return None if found is None else found.withColumn(BATCH_COLUMN, F.col(BATCH_COLUMN).cast("bigint"))

    def _latest(self, before_batch: int | None) -> DataFrame | None:
        """The latest row per key, deletes included, from the newest snapshot
        and the batches after it."""
        ch = self.changes()
        if ch is None:
            return None
        if before_batch is not None:
            ch = ch.where(F.col(BATCH_COLUMN) < F.lit(int(before_batch)))
        snapshot = self.snapshots.newest(before_batch)
        if snapshot is not None:
            ch = ch.where(F.col(BATCH_COLUMN) > F.lit(snapshot[0])).unionByName(snapshot[1])
        ordering = [*self.order, BATCH_COLUMN] if self.order_across_batches else [BATCH_COLUMN, *self.order]
        return latest_per_key(ch, self.keys, ordering, ch.columns)

    def current(self, before_batch: int | None = None) -> DataFrame | None:
        """The table after all committed batches (or those before ``before_batch``)."""
        latest = self._latest(before_batch)
        return None if latest is None else latest.where(~F.col(DELETED_COLUMN)).drop(DELETED_COLUMN, BATCH_COLUMN)

    def compact(self, snapshot_path: str) -> DataFrame:
        """Write the current table as a snapshot partitioned by ``partition_by``."""
        cur = self.current()
        writer = cur.write.mode("overwrite")
        if self.partition_by:
            writer = writer.partitionBy(*self.partition_by)
        writer.parquet(snapshot_path)
        # Read with the table's schema so partition values keep their types.
        return self.spark.read.schema(cur.schema).parquet(snapshot_path)


class HashTable(KeyedTable):
    """A serving hash store ``(hash, field) -> value``: totals overwrite,
    last write wins.  Hash names may come from the rows (prefix plus day)."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path, ["hash", "field"])

    def put(self, rows: DataFrame, batch_id: int) -> None:
        self.write(rows.select("hash", "field", F.col("value").cast("string").alias("value")), batch_id)

    def read(self) -> DataFrame | None:
        return self.current()


def write_routes(routed: DataFrame, tag_col: str, base_path: str, tags: Sequence[str]) -> dict[str, str]:
    """Write each tag's rows to its own folder; the input is cached once so
    the routing is evaluated a single time."""
    routed = routed.persist()
    paths = {}
    try:
        for tag in tags:
            path = f"{base_path.rstrip('/')}/{tag}"
            routed.where(F.col(tag_col) == F.lit(tag)).write.mode("overwrite").parquet(path)
            paths[tag] = path
    finally:
        routed.unpersist()
    return paths


def tagged_output(df: DataFrame, label: str | None = None) -> DataFrame:
    """Print-sink rows: each row's text prefixed with a label, or with the
    1-based number of the task that holds it (``3> ...``)."""
    prefix = F.lit(label) if label is not None else (F.spark_partition_id() + F.lit(1)).cast("string")
    body = F.to_json(F.struct(*[F.col(c) for c in df.columns]))
    return df.select(F.concat(prefix, F.lit("> "), body).alias("line"))


def topic_projection(
    df: DataFrame, value: str, key: str | None = None, partition: str | None = None, topic: str | None = None
) -> DataFrame:
    """Columns of a message-log sink: ``topic?, key?, partition?, value``.
    An explicit partition wins, else the key's hash, else the producer's choice."""
    types = dict(df.dtypes)

    def as_bytes(c: str):
        return F.col(c) if types[c] == "binary" else F.encode(F.col(c).cast("string"), "UTF-8")

    cols = [as_bytes(value).alias("value")]
    if key:
        cols.append(as_bytes(key).alias("key"))
    if partition:
        cols.append(F.col(partition).cast("int").alias("partition"))
    if topic:
        cols.append(F.lit(topic).alias("topic"))
    return df.select(*cols)


def publish_to_topic(df: DataFrame, servers: str, topic: str | None = None, options: dict[str, str] | None = None) -> None:
    """Write a ``topic_projection`` to a broker (needs the Kafka connector)."""
    w = df.write.format("kafka").option("kafka.bootstrap.servers", servers)
    if topic:
        w = w.option("topic", topic)
    for k, v in (options or {}).items():
        w = w.option(k, v)
    w.save()


def publish_atomically(df: DataFrame, path: str) -> None:
    """Replaces the table published at ``path`` as a whole: readers of
    ``published`` see the old rows until all new ones are written."""
    versions = Versions(df.sparkSession, path)
    before = versions.newest()
    versions.add(df, 0 if before is None else before[0] + 1)


def published(spark: SparkSession, path: str) -> DataFrame | None:
    """The table last published at ``path``, if any."""
    newest = Versions(spark, path).newest()
    return None if newest is None else newest[1]


def insert_select(spark: SparkSession, target: str, query: str) -> None:
    """Insert a query's result into a declared table."""
    spark.sql(f"INSERT INTO {target} {query}")
