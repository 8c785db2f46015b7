"""Change-feed jobs over the shop database and the layered order warehouse.

ODS: the current SKU, order and order-detail tables replayed from the change
feed.  DWD: details joined to their orders.  ADS: reports over the detail
layer.  Each layer is a function of the layer below, so a streaming run that
upserts each layer (``rillet.streaming``) converges on the same tables.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rillet.functions.numbers import exact_money_sum
from rillet.functions.time import ms_to_timestamp, zone_day
from rillet.operators.cdc import (
    decode_changes, each_once, envelope, flatten, image_columns, latest_changes, materialize, typed_changes,
)
from rillet.session import configure, new_work_path
from rillet.sources.tables import read_table

TOPIC_PREFIX = "shopdb.shop."
WAREHOUSE_ZONE = "GMT+8"

PRODUCT = [("id", "id", "int"), ("name", "name", "string"), ("category", "catagory", "string"),
           ("note", "note", "string"), ("price", "price", "double")]
SKU = [("id", "id", "int"), ("name", "name", "string"), ("category", "catagory", "int"), ("price", "price", "double")]
ORDER = [("id", "id", "string"), ("amt", "amt", "double"), ("address", "address", "string"), ("ts", "ts", "bigint"),
         ("status", "status", "int"), ("province_id", "province_id", "string"), ("user_id", "user_id", "string")]
DETAIL = [("id", "id", "string"), ("order_id", "order_id", "string"), ("sku_id", "sku_id", "int"),
          ("sku_name", "sku_name", "string"), ("sku_num", "sku_num", "int"), ("sku_price", "sku_price", "double"),
          ("sku_amt", "sku_amt", "double")]

AS_OF_INSTANT = "2026-06-04T00:00:00Z"
INCREMENT_BEGIN = "2026-06-03T00:00:00Z"
INCREMENT_END = "2026-06-04T00:00:00Z"
TOP_N = 3


def _instant(text: str):
    """An ISO instant as a timestamp literal (UTC)."""
    dt = datetime.fromisoformat(text.replace("Z", "+00:00")).astimezone(timezone.utc).replace(tzinfo=None)
    return F.lit(dt.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp")


def change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stored changes, redelivered copies among them.  Copies make no
    difference where the latest change per key decides; jobs that list changes
    drop them from the fields they list (``each_once``)."""
    configure(spark)
    return decode_changes(read_table(spark, data_dir, "db_changes"))


def table_changes(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return change_feed(spark, data_dir).where(F.col("topic") == F.lit(TOPIC_PREFIX + table))


# ---------------------------------------------------------------- decoding

def cdc_envelope(spark: SparkSession, data_dir: str) -> DataFrame:
    return envelope(change_feed(spark, data_dir))


def cdc_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    return flatten(change_feed(spark, data_dir))


def snapshot_then_changes(changes: DataFrame, database: str, tables: list[str]) -> DataFrame:
    """The snapshot and later changes of the listed tables only."""
    chosen = changes.where((F.col("db") == F.lit(database)) & F.col("table").isin(*tables))
    return each_once(chosen, "table", "partition", "offset", "op", F.col("key").alias("id"), "snapshot", "change_ms")


def cdc_snapshot_then_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return snapshot_then_changes(change_feed(spark, data_dir), "shop", ["order_info", "dim_sku"])


def product_inserts_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert events of the product table as typed columns: each event once,
    though an id may have several."""
    c = table_changes(spark, data_dir, "product").where(F.col("op") == F.lit("c"))
    return each_once(c, "partition", "offset", *image_columns("after", PRODUCT))


def product_cdc_replica(spark: SparkSession, data_dir: str) -> DataFrame:
    """The analytic replica fed with inserts only: the latest insert per id
    (snapshot reads, updates and deletes do not reach it)."""
    c = table_changes(spark, data_dir, "product").where(F.col("op") == F.lit("c"))
    return materialize(c, PRODUCT)


def cdc_materialize_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current product table from snapshot, inserts, updates and deletes."""
    return materialize(table_changes(spark, data_dir, "product"), PRODUCT)


# ---------------------------------------------------------------- time travel

def orders_as_of(changes: DataFrame, instant) -> DataFrame:
    """The order table as it stood at ``instant`` (record time)."""
    return materialize(changes.where(F.col("record_time") <= instant), ORDER)


def order_state_as_of(spark: SparkSession, data_dir: str, instant: str = AS_OF_INSTANT) -> DataFrame:
    return orders_as_of(table_changes(spark, data_dir, "order_info"), _instant(instant))


def incremental_order_changes(
    spark: SparkSession, data_dir: str, begin: str = INCREMENT_BEGIN, end: str = INCREMENT_END
) -> DataFrame:
    """Orders changed in ``(begin, end]``: the latest change per order."""
    c = table_changes(spark, data_dir, "order_info")
    window = c.where((F.col("record_time") > _instant(begin)) & (F.col("record_time") <= _instant(end)))
    latest = latest_changes(window, ORDER)
    return latest.select(
        F.col("key").alias("id"), "op", "amt", "status", "ts", "province_id", "user_id",
        F.col("record_time").alias("change_time"),
    )


def fold_snapshot(snapshot: DataFrame, later_changes: DataFrame) -> DataFrame:
    """Fold a stored snapshot with the changes after it into a new snapshot:
    snapshot rows act as the oldest version of their key."""
    names = [n for n, _, _ in ORDER]
    base = snapshot.select(
        F.lit(-1).cast("int").alias("partition"), F.lit(-1).cast("bigint").alias("offset"),
        F.lit("r").alias("op"), F.col("id").alias("key"), *names,
    )
    typed = typed_changes(later_changes, ORDER).select("partition", "offset", "op", "key", *names)
    both = base.unionByName(typed)
    latest = both.groupBy("key").agg(
        F.max_by(F.struct("op", *names), F.struct("offset", "partition")).alias("_r")
    )
    return latest.where(F.col("_r.op") != F.lit("d")).select(*[F.col(f"_r.{n}").alias(n) for n in names])


def order_snapshot_fold(spark: SparkSession, data_dir: str, instant: str = AS_OF_INSTANT) -> DataFrame:
    """Write the snapshot at ``instant`` as a table, fold the later changes
    into it and write the result as a new snapshot table."""
    c = table_changes(spark, data_dir, "order_info")
    cut = _instant(instant)
    snap_path = new_work_path(spark, "order_snapshot")
    orders_as_of(c, cut).write.mode("overwrite").parquet(snap_path)
    folded = fold_snapshot(spark.read.parquet(snap_path), c.where(F.col("record_time") > cut))
    out_path = new_work_path(spark, "order_snapshot_folded")
    folded.write.mode("overwrite").parquet(out_path)
    return spark.read.parquet(out_path)


# ---------------------------------------------------------------- ODS

def sku_table(changes: DataFrame) -> DataFrame:
    return materialize(changes, SKU)


def ods_sku(spark: SparkSession, data_dir: str) -> DataFrame:
    return sku_table(table_changes(spark, data_dir, "dim_sku"))


def order_table(changes: DataFrame, zone: str = WAREHOUSE_ZONE) -> DataFrame:
    """Current orders, with ``dt`` = order day in ``zone``."""
    return materialize(changes, ORDER).withColumn("dt", zone_day(ms_to_timestamp("ts"), zone))


def ods_order_info(spark: SparkSession, data_dir: str) -> DataFrame:
    return order_table(table_changes(spark, data_dir, "order_info"))


def detail_table(changes: DataFrame, zone: str = WAREHOUSE_ZONE) -> DataFrame:
    """Current details; ``ingest_ts`` is the record time of the deciding
    change (the ingestion clock as a column) and ``dt`` its day in ``zone``."""
    withclock = changes.withColumn("ingest_ts", F.col("record_time"))
    return materialize(withclock, DETAIL, ["ingest_ts"]).withColumn("dt", zone_day("ingest_ts", zone))


def ods_order_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    return detail_table(table_changes(spark, data_dir, "order_detail_info"))


# ---------------------------------------------------------------- DWD

def join_details(details: DataFrame, orders: DataFrame) -> DataFrame:
    """Details inner-joined to current orders; ``ts`` and ``dt`` come from the
    detail.  A shuffle join on order id (orders grow with the data)."""
    o = orders.select(F.col("id").alias("_oid"), "province_id", "user_id")
    j = details.join(o, details["order_id"] == o["_oid"], "inner")
    return j.select(
        "id", "order_id", "sku_id", "sku_name", "sku_num", "sku_price", "sku_amt",
        "province_id", "user_id", F.col("ingest_ts").alias("ts"), "dt",
    )


def dwd_order_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    return join_details(ods_order_detail(spark, data_dir), ods_order_info(spark, data_dir))


def orphan_details(details: DataFrame, orders: DataFrame) -> DataFrame:
    """Current details whose order is absent or deleted: the rows the detail
    layer's inner join leaves out (an anti join on order id)."""
    o = orders.select(F.col("id").alias("_oid"))
    return details.join(o, details["order_id"] == o["_oid"], "left_anti")


def order_detail_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    return orphan_details(ods_order_detail(spark, data_dir), ods_order_info(spark, data_dir))


# ---------------------------------------------------------------- ADS

def province_daily_sales(detail: DataFrame) -> DataFrame:
    return detail.groupBy("dt", "province_id").agg(
        exact_money_sum("sku_amt").alias("sales"),
        F.count(F.lit(1)).alias("details"),
        F.count_distinct("order_id").alias("orders"),
    )


def ads_province_daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return province_daily_sales(dwd_order_detail(spark, data_dir))


def sales_by(detail: DataFrame, keys: list[str]) -> DataFrame:
    return detail.groupBy(*keys).agg(
        exact_money_sum("sku_amt").alias("revenue"),
        F.coalesce(F.sum("sku_num"), F.lit(0)).cast("bigint").alias("units"),
        F.count_distinct("order_id").alias("orders"),
    )


def province_sku_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales_by(dwd_order_detail(spark, data_dir), ["province_id", "sku_id"])


def with_sku_category(detail: DataFrame, skus: DataFrame) -> DataFrame:
    """Left lookup of the current SKU category.  The SKU table is derived
    from the change feed and grows with the data, so the join is left to
    adaptive execution: it broadcasts the SKU side when its measured size is
    small, and otherwise splits the partitions of the five hot SKUs (skew
    join) instead of sending them to one task."""
    s = skus.select(F.col("id").alias("_sku"), "category")
    return detail.join(s, detail["sku_id"] == s["_sku"], "left").drop("_sku")


def category_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    d = with_sku_category(dwd_order_detail(spark, data_dir), ods_sku(spark, data_dir))
    return sales_by(d, ["category"])


def top_skus(sales: DataFrame, n: int = TOP_N) -> DataFrame:
    """Top SKUs by revenue per province (ties: smaller sku_id, NULL last).
    The window runs over the aggregated report."""
    w = Window.partitionBy("province_id").orderBy(F.col("revenue").desc(), F.col("sku_id").asc_nulls_last())
    return sales.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n).select(
        "province_id", F.col("rank").cast("int"), "sku_id", "revenue"
    )


def top_skus_per_province(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_skus(province_sku_sales(spark, data_dir))


def enrich_details(detail: DataFrame, provinces: DataFrame, users: DataFrame, skus: DataFrame) -> DataFrame:
    """Resolve province, user and SKU ids to names and values; every lookup is
    a left join on a one-row-per-key side, so no detail is dropped or repeated.
    The stored province table is broadcast after a size check; the user and
    SKU tables are derived and grow with the data, so adaptive execution
    decides from their measured size."""
    p = provinces.select(F.col("province_id").alias("_p"), F.col("name").alias("province_name"))
    u = users.select(F.col("user_id").alias("_u"), "user_name")
    s = skus.select(F.col("id").alias("_s"), "category")
    j = (
        detail.join(p, detail["province_id"] == p["_p"], "left")
        .join(u, detail["user_id"] == u["_u"], "left")
        .join(s, detail["sku_id"] == s["_s"], "left")
    )
    return j.select("id", "order_id", "sku_id", "sku_amt", "dt", "province_name", "user_name", "category")


def order_detail_enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    from rillet.plans.binlog import user_table_from_binlog

    return enrich_details(
        dwd_order_detail(spark, data_dir),
        read_table(spark, data_dir, "province_dim"),
        user_table_from_binlog(spark, data_dir),
        ods_sku(spark, data_dir),
    )
