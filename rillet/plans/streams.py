"""Jobs that read a stored table as a stream and return the table that the
stream keeps.  Each run starts a stream of its own under the work folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.functions.time import ms_to_timestamp
from rillet.plans.changes import SKU, TOPIC_PREFIX
from rillet.session import configure, new_work_path, ship_package
from rillet.streaming.jobs import (
    AccessWindows, StatusChangelog, access_windows_stream_job, run_until_done, status_changelog_job, table_stream,
    unpaid_order_stream_job,
)
from rillet.sources.tables import read_table
from rillet.streaming.sinks import KeyedTable
from rillet.streaming.warehouse import WarehouseTables, history_job, warehouse_stream_job

# Up to which midnight (UTC) each cut of a replay reads details and orders; the last reads everything.
REPLAY_CUTS = [("2026-06-03", "2026-06-02"), ("2026-06-04", "2026-06-05"), ("2026-06-06", "2026-06-05")]


def unpaid_order_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders that were neither paid nor cancelled within 24 hours."""
    configure(spark)
    ship_package(spark)
    work = new_work_path(spark, "unpaid-orders")
    alerts = KeyedTable(spark, f"{work}/alerts", ["id"])
    run_until_done(unpaid_order_stream_job(table_stream(spark, data_dir, "order_messages"), alerts, f"{work}/checkpoint"))
    return alerts.current().select("id", "user_id", "money", "placed_at", "due_at")


def access_windows(tables: AccessWindows, gap_ms: int = 5_000) -> DataFrame:
    """One row per full group and per session that the stream has found."""
    found = tables.groups.current().select(
        "kind", "domain", "group_no", "first_seq", "last_seq", F.lit(None).cast("timestamp").alias("session_start"),
        F.lit(None).cast("timestamp").alias("session_end"), "traffic", "rows")
    none = F.lit(None).cast("bigint")
    return found.unionByName(tables.sessions.current().select(
        F.lit("session").alias("kind"), F.lit(None).cast("string").alias("domain"), none.alias("group_no"), none.alias("first_seq"),
        none.alias("last_seq"), ms_to_timestamp("session_start_ms").alias("session_start"),
        ms_to_timestamp(F.col("last_ms") + gap_ms).alias("session_end"), "traffic", "rows"))


def access_windows_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Traffic per five rows of a domain, per five rows of the log, and per
    session of activity, from the access log read as a stream."""
    configure(spark)
    work = new_work_path(spark, "access-windows")
    tables = AccessWindows(spark, work)
    run_until_done(access_windows_stream_job(table_stream(spark, data_dir, "access_lines"), tables, f"{work}/checkpoint"))
    return access_windows(tables)


def order_status_changelog(spark: SparkSession, data_dir: str) -> DataFrame:
    """The number of orders per status as a changelog: each order that changes
    its status takes back the old counts of both."""
    configure(spark)
    work = new_work_path(spark, "order-status")
    tables = StatusChangelog(spark, work)
    run_until_done(status_changelog_job(table_stream(spark, data_dir, "order_messages"), tables, f"{work}/checkpoint"))
    return tables.steps.changes().select("partition", "offset", "status", "op", "cnt")


def warehouse_stream_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """The warehouse's detail and report layers after each cut of a replay in
    which details run ahead of their orders and orders ahead of their details.
    The stream stops after each cut and resumes from its checkpoint."""
    configure(spark)
    work = new_work_path(spark, "warehouse-replay")
    records = read_table(spark, data_dir, "db_changes")
    cut = F.lit(len(REPLAY_CUTS) + 1)
    for number, (details, orders) in reversed(list(enumerate(REPLAY_CUTS, 1))):
        for table, midnight in (("order_detail_info", details), ("order_info", orders)):
            read = (F.col("topic") == TOPIC_PREFIX + table) & (F.col("timestamp") < F.lit(midnight).cast("timestamp"))
            cut = F.when(read, number).otherwise(cut)

    tables = WarehouseTables(spark, f"{work}/tables")
    feed = spark.readStream.schema(records.schema)
    for number in range(1, len(REPLAY_CUTS) + 2):
        records.where(cut == number).write.mode("append").parquet(f"{work}/feed")
        run_until_done(warehouse_stream_job(feed.parquet(f"{work}/feed"), tables, f"{work}/checkpoint"))
        detail = tables.dwd_order_detail().select(
            F.lit("detail").alias("layer"), "id", "order_id", "user_id", "dt", "province_id", F.col("sku_amt").alias("amount"))
        report = tables.ads_province_daily_sales().select(
            F.lit("report").alias("layer"), "dt", "province_id", F.col("sales").alias("amount"), "details", "orders")
        detail.unionByName(report, allowMissingColumns=True).write.parquet(f"{work}/layers/cut={number}")
    return spark.read.parquet(f"{work}/layers").select(
        "cut", "layer", "id", "order_id", "user_id", "dt", "province_id", "amount", "details", "orders")


def sku_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of each SKU with its period of validity."""
    configure(spark)
    work = new_work_path(spark, "sku-history")
    table = KeyedTable(spark, f"{work}/history", ["key", "version"])
    run_until_done(history_job(table_stream(spark, data_dir, "db_changes"), table, f"{work}/checkpoint", TOPIC_PREFIX + "dim_sku", SKU))
    return table.current().select("id", "version", "name", "category", "price", "valid_from", "valid_to")
