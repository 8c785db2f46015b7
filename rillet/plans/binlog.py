"""Multi-row binlog messages: one statement's rows per message."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.functions.json import strict_string_field, with_json_object
from rillet.functions.text import snake_to_camel
from rillet.operators.keyed import apply_changes
from rillet.session import configure
from rillet.sources.tables import read_table, record_text, topic_records


def binlog_messages(records: DataFrame) -> DataFrame:
    """Object messages -> ``partition, offset, database, table, type, data``
    with ``data`` an array of string maps (one per row)."""
    r = with_json_object(records.select("partition", "offset", "value"), record_text("value")).where(F.col("_v").isNotNull())
    return r.select(
        "partition", "offset",
        strict_string_field("_v", "database").alias("database"),
        strict_string_field("_v", "table").alias("table"),
        strict_string_field("_v", "type").alias("type"),
        F.try_variant_get("_v", "$.data", "array<map<string,string>>").alias("data"),
    )


def binlog_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per element of ``data`` with its 1-based position."""
    configure(spark)
    m = binlog_messages(topic_records(read_table(spark, data_dir, "binlog_batches")))
    return m.select(
        "partition", "offset", "database", "table", "type", F.posexplode("data").alias("_pos", "row")
    ).withColumn("position", (F.col("_pos") + 1).cast("int")).drop("_pos")


def binlog_row_maps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert rows as string maps with camelCase column names."""
    rows = binlog_rows(spark, data_dir).where(F.col("type") == F.lit("INSERT"))
    return rows.select(
        "table", "partition", "offset", "position",
        F.transform_keys("row", lambda k, _: snake_to_camel(k)).alias("row"),
    )


def current_users(rows: DataFrame) -> DataFrame:
    """Replay user-row changes in (partition, offset, position) order; the
    last change per user_id decides and DELETE removes the user."""
    users = rows.where(
        (F.col("database") == F.lit("shop")) & (F.col("table") == F.lit("user_info"))
        & F.col("type").isin("INSERT", "UPDATE", "DELETE")
    )
    r = F.col("row")
    level = r["user_level"]
    typed = users.select(
        "partition", "offset", "position", "type",
        r["user_id"].alias("user_id"),
        r["user_name"].alias("user_name"),
        F.when(level.rlike(r"^[0-9]+\z"), level.try_cast("int")).alias("user_level"),
        r["province_id"].alias("province_id"),
        F.try_to_timestamp(r["reg_time"], F.lit("yyyy-MM-dd HH:mm:ss")).alias("reg_time"),
        r["last_login_ip"].alias("last_login_ip"),
    ).where(F.col("user_id").isNotNull())
    cols = ["user_name", "user_level", "province_id", "reg_time", "last_login_ip"]
    return apply_changes(
        typed, ["user_id"], ["partition", "offset", "position"], F.col("type") == F.lit("DELETE"), cols
    )


def user_table_from_binlog(spark: SparkSession, data_dir: str) -> DataFrame:
    return current_users(binlog_rows(spark, data_dir))
