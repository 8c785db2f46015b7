"""The layered order warehouse kept current from the change feed.

Each micro-batch of change records:

1. upserts the ODS tables (SKUs, orders, details) with the latest change per
   key in the batch, deletes as delete markers;
2. re-joins only the *touched* orders (changed orders, orders of changed
   details, and orders that touched details used to belong to) into the DWD
   detail layer, and deletes DWD rows that no longer join (a deleted order or
   detail), so a detail that arrives before its order appears once the order
   does;
3. recomputes only the touched ``(dt, province_id)`` groups of the ADS report
   from the DWD layer, and deletes groups that lost all their rows.

All tables are ``KeyedTable``s written under the batch number, so a replayed
batch rewrites exactly its first attempt and a restart from the checkpoint
converges on the same tables as the bounded jobs in ``rillet.plans.changes``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rillet.functions.time import ms_to_timestamp, zone_day
from rillet.operators.cdc import change_rows, decode_changes, typed_changes
from rillet.operators.keyed import latest_per_key
from rillet.operators.ordered import Running, running_aggregates
from rillet.plans.changes import DETAIL, ORDER, SKU, TOPIC_PREFIX, WAREHOUSE_ZONE, join_details, province_daily_sales
from rillet.session import configure
from rillet.sources.tables import topic_records
from rillet.streaming.jobs import _start
from rillet.streaming.sinks import DELETED_COLUMN, KeyedTable


class WarehouseTables:
    def __init__(self, spark: SparkSession, root: str):
        root = root.rstrip("/")
        # Change order is offset order within a key, across batches too, so a
        # redelivered old change never outranks a newer one.
        by_offset = dict(order=["offset", "partition"], order_across_batches=True)
        self.skus = KeyedTable(spark, f"{root}/ods_sku", ["key"], **by_offset)
        self.orders = KeyedTable(spark, f"{root}/ods_order_info", ["key"], partition_by=["dt"], **by_offset)
        self.details = KeyedTable(spark, f"{root}/ods_order_detail", ["key"], partition_by=["dt"], **by_offset)
        self.dwd = KeyedTable(spark, f"{root}/dwd_order_detail", ["id"], [], ["dt"])
        self.ads = KeyedTable(spark, f"{root}/ads_province_daily_sales", ["dt", "province_id"])

    def ods_sku(self) -> DataFrame:
        return self.skus.current().select(*[n for n, _, _ in SKU])

    def ods_order_info(self) -> DataFrame:
        return self.orders.current().select(*[n for n, _, _ in ORDER], "dt")

    def ods_order_detail(self) -> DataFrame:
        return self.details.current().select(*[n for n, _, _ in DETAIL], "ingest_ts", "dt")

    def dwd_order_detail(self) -> DataFrame:
        return self.dwd.current()

    def ads_province_daily_sales(self) -> DataFrame:
        return self.ads.current()


def _upsert(table: KeyedTable, rows: DataFrame, batch_id: int) -> None:
    table.write(rows.withColumnRenamed("_delete", DELETED_COLUMN), batch_id, deleted=F.col(DELETED_COLUMN))


def _null_safe_semi(df: DataFrame, keys: DataFrame, cols: list[str]) -> DataFrame:
    k = keys.select(*[F.col(c).alias(f"_k_{c}") for c in cols]).distinct()
    cond = None
    for c in cols:
        e = df[c].eqNullSafe(F.col(f"_k_{c}"))
        cond = e if cond is None else cond & e
    return df.join(k, cond, "left_semi")


def apply_batch(tables: WarehouseTables, records: DataFrame, batch_id: int) -> None:
    spark = records.sparkSession
    configure(spark)
    ch = decode_changes(topic_records(records)).persist()
    try:
        def of(table: str) -> DataFrame:
            return ch.where(F.col("topic") == F.lit(TOPIC_PREFIX + table))

        _upsert(tables.skus, change_rows(of("dim_sku"), SKU), batch_id)
        orders = change_rows(of("order_info"), ORDER).withColumn(
            "dt", zone_day(ms_to_timestamp("ts"), WAREHOUSE_ZONE))
        details = change_rows(of("order_detail_info").withColumn("ingest_ts", F.col("record_time")), DETAIL, ["ingest_ts"])
        details = details.withColumn("dt", zone_day("ingest_ts", WAREHOUSE_ZONE))
        _upsert(tables.orders, orders, batch_id)
        _upsert(tables.details, details, batch_id)

        prev_dwd = tables.dwd.current(before_batch=batch_id)
        touched_orders = orders.select(F.col("key").alias("oid")).unionByName(
            details.where(F.col("order_id").isNotNull()).select(F.col("order_id").alias("oid")))
        touched_details = details.select(F.col("key").alias("did"))
        if prev_dwd is not None:
            prev_touched = prev_dwd.join(touched_orders, prev_dwd["order_id"] == touched_orders["oid"], "left_semi").unionByName(
                prev_dwd.join(touched_details, prev_dwd["id"] == touched_details["did"], "left_semi"))
            touched_orders = touched_orders.unionByName(prev_touched.select(F.col("order_id").alias("oid")))
        else:
            prev_touched = None
        touched_orders = touched_orders.distinct().persist()

        cur_orders = tables.ods_order_info().join(touched_orders, F.col("id") == F.col("oid"), "left_semi")
        cur_details = tables.ods_order_detail().join(touched_orders, F.col("order_id") == F.col("oid"), "left_semi")
        new_dwd = join_details(cur_details, cur_orders).persist()
        rows = new_dwd.withColumn("_delete", F.lit(False))
        if prev_touched is not None:
            gone = prev_touched.dropDuplicates(["id"]).join(new_dwd.select("id"), "id", "left_anti")
            rows = rows.unionByName(gone.withColumn("_delete", F.lit(True)))
        _upsert(tables.dwd, rows, batch_id)

        groups = new_dwd.select("dt", "province_id")
        if prev_touched is not None:
            groups = groups.unionByName(prev_touched.select("dt", "province_id"))
        groups = groups.distinct().persist()
        fresh = province_daily_sales(_null_safe_semi(tables.dwd_order_detail(), groups, ["dt", "province_id"]))
        left = fresh.select(F.col("dt").alias("_dt"), F.col("province_id").alias("_province"))
        emptied = groups.join(left, F.col("dt").eqNullSafe(F.col("_dt")) & F.col("province_id").eqNullSafe(F.col("_province")), "left_anti")
        report = fresh.withColumn("_delete", F.lit(False)).unionByName(
            emptied.select(
                "dt", "province_id", F.lit(None).cast("double").alias("sales"), F.lit(None).cast("bigint").alias("details"),
                F.lit(None).cast("bigint").alias("orders"), F.lit(True).alias("_delete"),
            )
        )
        _upsert(tables.ads, report, batch_id)
        for df in (touched_orders, new_dwd, groups):
            df.unpersist()
    finally:
        ch.unpersist()


def warehouse_stream_job(records: DataFrame, tables: WarehouseTables, checkpoint: str, **trigger) -> StreamingQuery:
    """Keep all warehouse layers current while the change feed streams in."""
    writer = records.writeStream.foreachBatch(lambda batch, batch_id: apply_batch(tables, batch, batch_id))
    return _start(writer, checkpoint, trigger.get("available_now", True), trigger.get("processing_time"))


def history_job(records: DataFrame, table: KeyedTable, checkpoint: str, topic: str, spec, **trigger) -> StreamingQuery:
    """Every version of each row of ``topic`` with its period of validity.

    ``table`` is keyed by (key, version).  A change opens a version if its
    columns of ``spec`` differ from those in force; the version before ends at
    that moment, or when the row is deleted.  Each batch goes on from the last
    version of the keys that it touches; changes up to its offset are known."""
    names = [name for name, _, _ in spec]

    def handle(batch: DataFrame, batch_id: int) -> None:
        configure(batch.sparkSession)
        changes = decode_changes(topic_records(batch.where(F.col("topic") == topic)))
        new = typed_changes(changes, spec).select(
            "key", "offset", "record_time", *names, (F.col("op") == "d").alias("gone"), F.lit(False).alias("old"), F.lit(0).alias("version"),
            F.lit(None).cast("timestamp").alias("valid_from"))
        before = table.current(before_batch=batch_id)
        if before is not None:
            last = latest_per_key(before.join(new.select("key").distinct(), "key", "left_semi"), ["key"], ["version"])
            known = last.select(F.col("key").alias("_key"), F.col("last_offset"))
            new = new.join(known, F.col("key") == F.col("_key"), "left").where(
                F.col("last_offset").isNull() | (F.col("offset") > F.col("last_offset"))).drop("_key", "last_offset")
            new = new.unionByName(last.select(
                "key", F.col("last_offset").alias("offset"), F.coalesce("valid_to", "valid_from").alias("record_time"), *names,
                F.col("valid_to").isNotNull().alias("gone"), F.lit(True).alias("old"), "version", "valid_from"))

        stretch = F.floor(F.col("offset") / (1 << 20))
        image = F.struct("offset", "gone", *names)
        seen = running_aggregates(new, ["offset"], {"was": Running(image, "max", inclusive=False)}, bucket=stretch, keys=["key"])
        in_force = F.coalesce(~F.col("was.gone"), F.lit(False))
        same = F.struct(*names).eqNullSafe(F.struct(*[F.col(f"was.{name}") for name in names]))
        turns = seen.where(F.col("old") | F.when(F.col("gone"), in_force).otherwise(~in_force | ~same))
        opens = F.when(F.col("old"), F.col("version")).otherwise((~F.col("gone")).cast("int"))
        numbered = running_aggregates(turns.withColumn("opens", opens), ["offset"], {
            "turn": Running(F.lit(1)), "number": Running(F.col("opens"))}, bucket=stretch, keys=["key"]).persist()
        try:
            ends = numbered.select(F.col("key").alias("_key"), (F.col("turn") - 1).alias("_turn"), F.col("record_time").alias("ends"),
                                   F.when(F.col("gone"), F.col("offset")).alias("end_offset"))
            # A deleted row's last version is known to have ended; nothing about it changes.
            versions = numbered.where(~F.col("gone")).join(ends, (F.col("key") == F.col("_key")) & (F.col("turn") == F.col("_turn")), "left")
            table.write(versions.select(
                "key", F.col("number").cast("int").alias("version"), *names, F.coalesce("valid_from", "record_time").alias("valid_from"),
                F.col("ends").alias("valid_to"), F.coalesce("end_offset", "offset").alias("last_offset")), batch_id)
        finally:
            numbered.unpersist()

    writer = records.writeStream.foreachBatch(handle)
    return _start(writer, checkpoint, trigger.get("available_now", True), trigger.get("processing_time"))
