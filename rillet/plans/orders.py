"""Order-topic jobs: lenient parsing, the keyed order table (latest by order
time or by arrival), and the status funnel per order day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.functions.json import field, is_integer, lenient_number, strict_string_field, with_json_object
from rillet.functions.numbers import exact_money_sum
from rillet.operators.keyed import latest_per_key
from rillet.session import configure
from rillet.sources.tables import read_table, record_text, topic_records

ORDER_COLUMNS = ["id", "user_id", "money", "status", "ts"]


def order_fields(records: DataFrame, *keep: str) -> DataFrame:
    """Lenient order messages with the ``keep`` columns of their records:
    wrong-typed fields become NULL; money accepts a number or a numeric string,
    status an integer.  Rows without an id or whose ts is not exactly 17 digits
    are dropped."""
    r = with_json_object(records, record_text("value")).where(F.col("_v").isNotNull())
    status = F.when(is_integer(field("_v", "status")), F.try_variant_get("_v", "$.status", "int"))
    parsed = r.select(
        "topic", "partition", "offset", *keep,
        strict_string_field("_v", "id").alias("id"),
        strict_string_field("_v", "userId").alias("user_id"),
        lenient_number("_v", "money", "double").alias("money"),
        status.alias("status"),
        strict_string_field("_v", "ts").alias("ts"),
    )
    return parsed.where(F.col("id").isNotNull() & F.col("ts").rlike(r"^[0-9]{17}\z"))


def parse_orders(records: DataFrame) -> DataFrame:
    """The fields of order messages, each record once, and the day ``dt``, the
    first 8 characters of ts."""
    return topic_records(order_fields(records)).drop("topic").withColumn("dt", F.substring("ts", 1, 8))


def order_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    configure(spark)
    return parse_orders(read_table(spark, data_dir, "order_messages"))


def latest_orders_by_time(orders: DataFrame) -> DataFrame:
    """One row per id: greatest ts, then greatest offset."""
    return latest_per_key(orders, ["id"], ["ts", "offset"], [*ORDER_COLUMNS[1:], "dt"])


def order_ingest_keyed(spark: SparkSession, data_dir: str) -> DataFrame:
    return latest_orders_by_time(order_rows(spark, data_dir)).select(*ORDER_COLUMNS, "dt")


def order_latest_by_arrival(spark: SparkSession, data_dir: str) -> DataFrame:
    """The last-arriving version per id, whatever its ts (a replacing table)."""
    return latest_per_key(order_rows(spark, data_dir), ["id"], ["offset", "partition"], ORDER_COLUMNS[1:]).select(
        *ORDER_COLUMNS
    )


def status_funnel(latest: DataFrame) -> DataFrame:
    s = F.col("status")
    paid_money = F.coalesce(exact_money_sum(F.when(s == 1, F.col("money"))), F.lit(0.0))
    return latest.groupBy("dt").agg(
        F.count(F.lit(1)).alias("orders"),
        F.count(F.when(s == 0, F.lit(1))).alias("placed"),
        F.count(F.when(s == 1, F.lit(1))).alias("paid"),
        F.count(F.when(s == 2, F.lit(1))).alias("cancelled"),
        paid_money.alias("paid_money"),
    )


def order_status_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    return status_funnel(order_ingest_keyed(spark, data_dir))
