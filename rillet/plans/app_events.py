"""App-event jobs: quarantine, startup ETL with IP-to-region lookup, active
users, per-user counts, repeatable user samples and a unified activity feed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rillet.functions.json import (
    integer_or_digits, is_string, field, strict_string_field, string_field, with_json_object,
)
from rillet.functions.net import ipv4_to_long
from rillet.functions.time import day_string, hour_string, utc_date
from rillet.operators.joins import range_lookup
from rillet.plans.live import live_event_decode
from rillet.session import configure
from rillet.sources.tables import read_table, record_id, record_text, topic_records

SAMPLE_BUCKETS = 10
STARTUP = "startup"
STRING_FIELDS = ["device", "deviceType", "os", "event", "net", "channel", "uid"]


def app_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """App-event records with their value text and JSON object ``_v`` (NULL
    when the value is not a JSON object).  Copies are still present: each
    job extracts its fields and then keeps each record once, so the dedupe
    shuffle carries only those fields."""
    configure(spark)
    r = read_table(spark, data_dir, "app_event_records")
    return with_json_object(r.withColumn("_text", record_text("value")), "_text")


def once(projected: DataFrame) -> DataFrame:
    """Each record once, from a projection that still holds the record id."""
    return topic_records(projected).drop("topic")


def malformed_records(records: DataFrame) -> DataFrame:
    """Records whose value is NULL, not JSON, or JSON but not an object."""
    bad = records.where(F.col("_v").isNull()).select(
        "topic", "partition", "offset", record_id().alias("id"), F.col("_text").alias("raw"))
    return once(bad).select("id", "raw")


def malformed_app_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return malformed_records(app_records(spark, data_dir))


def with_region(df: DataFrame, ip_ranges: DataFrame, ip_col: str = "ip") -> DataFrame:
    """Add ``ip_num``, ``province_id`` and ``city`` through the range table."""
    numbered = df.withColumn("ip_num", ipv4_to_long(F.col(ip_col)))
    return range_lookup(numbered, "ip_num", ip_ranges, "ip_lo", "ip_hi", "range_id", ["province_id", "city"])


def ip_region_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    r = app_records(spark, data_dir).where(F.col("_v").isNotNull())
    events = once(r.select("topic", "partition", "offset", string_field("_v", "ip").alias("ip")))
    return with_region(events, read_table(spark, data_dir, "ip_ranges")).select(
        "partition", "offset", "ip", "ip_num", "province_id", "city"
    )


def startup_events(records: DataFrame, ip_ranges: DataFrame) -> DataFrame:
    """The 17-column startup table: parsed fields, record id, UTC day and
    hour, region from the IP, and the load time ``ts`` (record time in ms)."""
    objs = records.where(F.col("_v").isNotNull())
    fields = objs.select(
        "topic", "partition", "offset",
        record_id().alias("id"),
        *[string_field("_v", k).alias(k) for k in STRING_FIELDS],
        F.coalesce(integer_or_digits("_v", "nu"), F.lit(0)).cast("int").alias("nu"),
        string_field("_v", "ip").alias("ip"),
        F.coalesce(integer_or_digits("_v", "time"), F.lit(0)).alias("time"),
        string_field("_v", "version").alias("version"),
        F.unix_millis("timestamp").alias("ts"),
    ).where(F.col("event") == F.lit(STARTUP))
    base = once(fields).drop("partition", "offset")
    located = with_region(base, ip_ranges)
    return located.select(
        "id", *STRING_FIELDS, "nu", "ip", "time", "version",
        F.col("province_id").alias("province"), "city",
        day_string("time").alias("day"), hour_string("time").alias("hour"), "ts",
    )


def startup_event_etl(spark: SparkSession, data_dir: str) -> DataFrame:
    return startup_events(app_records(spark, data_dir), read_table(spark, data_dir, "ip_ranges"))


def hourly_startups_by_province(spark: SparkSession, data_dir: str) -> DataFrame:
    s = startup_event_etl(spark, data_dir)
    return s.groupBy("day", "hour", "province").agg(
        F.count(F.lit(1)).alias("startups"), F.count_distinct("uid").alias("users")
    )


def user_events(records: DataFrame, *more: Column) -> DataFrame:
    """Object records with a string uid, each once: ``partition, offset,
    uid, has_ip`` (ip is a JSON string, even empty), ``time_ms`` (a JSON
    integer or digit string, else NULL) and ``more`` columns."""
    objs = records.where(F.col("_v").isNotNull()).select(
        "topic", "partition", "offset",
        strict_string_field("_v", "uid").alias("uid"),
        is_string(field("_v", "ip")).alias("has_ip"),
        integer_or_digits("_v", "time").alias("time_ms"), *more,
    )
    return once(objs.where(F.col("uid").isNotNull()))


def user_event_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events per uid and those whose ip is a JSON string (even empty).  The
    hot uid is pre-counted in every task before the shuffle."""
    u = user_events(app_records(spark, data_dir))
    return u.groupBy("uid").agg(F.count(F.lit(1)).alias("events"), F.count(F.when(F.col("has_ip"), F.lit(1))).alias("with_ip"))


def daily_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact distinct uids per UTC day."""
    u = user_events(app_records(spark, data_dir)).withColumnRenamed("time_ms", "_t")
    kept = u.where(F.col("_t").isNotNull())
    return kept.groupBy(utc_date("_t").alias("day")).agg(F.count_distinct("uid").alias("users"))


FUNNEL = {"startup": "started", "browse": "browsed", "cart": "carted", "pay": "paid"}


def funnel_steps(events: DataFrame) -> DataFrame:
    """How many users reached each step of the day's funnel in order, from rows
    of ``uid, time_ms, event``.

    A user's day is cut into minutes.  Each minute is reduced to the step at
    which it leaves a user who enters it at step 0, 1, and so on; these are then
    followed through the day.  So no list is longer than a minute has different
    times, or a day has minutes, however many events a user has."""
    step = F.array_position(F.array(*map(F.lit, FUNNEL)), F.col("event"))
    rows = events.withColumn("step", step).where("step > 0").select(
        "uid", utc_date("time_ms").alias("day"), F.floor(F.col("time_ms") / 60_000).alias("minute"), F.struct("time_ms", "step").alias("event"))
    entered = F.array(*[F.lit(i).cast("long") for i in range(len(FUNNEL) + 1)])
    left = F.aggregate(F.array_sort(F.collect_set("event")), entered, lambda at, event: F.transform(
        at, lambda reached: F.when(event["step"] == reached + 1, event["step"]).otherwise(reached)))
    minutes = rows.groupBy("uid", "day", "minute").agg(left.alias("left"))
    furthest = F.aggregate(F.array_sort(F.collect_list(F.struct("minute", "left"))), F.lit(0).cast("long"),
                           lambda reached, minute: F.get(minute["left"], reached.cast("int")))
    users = minutes.groupBy("uid", "day").agg(furthest.alias("step")).where("step > 0")
    return users.groupBy("day").agg(*[F.count(F.when(F.col("step") >= i, 1)).alias(name) for i, name in enumerate(FUNNEL.values(), 1)])


def purchase_funnel_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day, how many users went from startup to browsing, to the cart and
    to payment, in that order."""
    events = user_events(app_records(spark, data_dir), strict_string_field("_v", "event").alias("event"))
    return funnel_steps(events.where(F.col("time_ms").isNotNull()))


def app_user_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """For the users first seen on each day, how many were active again on each
    later day."""
    events = user_events(app_records(spark, data_dir)).where(F.col("time_ms").isNotNull())
    days = events.groupBy("uid").agg(F.collect_set(utc_date("time_ms")).alias("days"))  # no longer than the time span
    active = days.select(F.array_min("days").alias("cohort_day"), F.explode("days").alias("day")).groupBy("cohort_day", "day").agg(
        F.count("*").alias("users"))
    later = F.date_diff("day", "cohort_day")
    cohort = F.max(F.when(later == 0, F.col("users"))).over(Window.partitionBy("cohort_day"))
    return active.select("cohort_day", later.alias("days_later"), cohort.alias("cohort_users"), "users")


def in_sample(uid, buckets: int = SAMPLE_BUCKETS):
    """A uid is in the sample when the first 8 hex digits of its MD5, as a
    number, are 0 modulo ``buckets``: a fixed function of the uid alone."""
    return F.pmod(F.conv(F.substring(F.md5(uid), 1, 8), 16, 10).cast("bigint"), F.lit(buckets)) == F.lit(0)


def key_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    u = user_events(app_records(spark, data_dir))
    return u.where(in_sample(F.col("uid"))).select("partition", "offset", "uid")


def unified_user_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """App and live events, two shapes, mapped onto one activity table."""
    app = once(app_records(spark, data_dir).where(F.col("_v").isNotNull()).select(
        "topic", "partition", "offset",
        string_field("_v", "uid").alias("user"),
        integer_or_digits("_v", "time").alias("event_ms"),
        string_field("_v", "event").alias("action"),
    )).select(F.lit("app").alias("source"), "partition", "offset", "user", "event_ms", "action")
    live = live_event_decode(spark, data_dir).select(
        F.lit("live").alias("source"), "partition", "offset",
        F.col("userid").alias("user"), "event_ms", F.col("type").alias("action"),
    )
    return app.unionByName(live)
