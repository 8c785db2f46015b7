"""Live-room event jobs: decoding, per-minute statistics with a watermark,
changelogs, keyed list state, idle-expiring counters, timers and distinct users.

Arrival order is ``(record_time, partition, offset)``; order-dependent jobs use
the bucketed running aggregates, bucketed by hour of record time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.functions.json import integer_or_digits, string_field, with_json_object
from rillet.functions.time import ms_to_timestamp
from rillet.operators.ordered import Running, ordered_concat, running_aggregates, time_bucket
from rillet.operators.windows import windowed_aggregate
from rillet.session import configure
from rillet.sources.tables import read_table, record_text

ARRIVAL = ["record_time", "partition", "offset"]
MINUTE_MS = 60_000
WATERMARK_DELAY_MS = 10_000
IDLE_TTL_MS = 10_000
TIMER_DELAY_MS = 15_000


def decode_live_events(records: DataFrame) -> DataFrame:
    """Records whose value is a JSON object -> typed live events, each record
    once.  ``event_ms`` accepts a JSON integer or a string of digits.  Fields
    are extracted before copies are dropped, so only they are shuffled."""
    kept = records.select("topic", "partition", "offset", F.col("timestamp").alias("record_time"), "value")
    fields = (
        with_json_object(kept, record_text("value"))
        .where(F.col("_v").isNotNull())
        .select(
            "topic", "partition", "offset", "record_time",
            integer_or_digits("_v", "ts").alias("event_ms"),
            string_field("_v", "type").alias("type"),
            string_field("_v", "userid").alias("userid"),
            string_field("_v", "province").alias("province"),
        )
    )
    # Copies share their record time, so keying the dedupe on it too changes
    # nothing on a table and lets a watermark on record time evict the
    # dedupe state on a stream.
    once = fields.dropDuplicates(["topic", "partition", "offset", "record_time"])
    return once.select(
        "partition", "offset", "record_time", "event_ms", ms_to_timestamp("event_ms").alias("event_time"),
        "type", "userid", "province",
    )


def live_event_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    configure(spark)
    return decode_live_events(read_table(spark, data_dir, "live_event_records"))


def _bucket():
    return time_bucket("record_time")


def changelog_counts(events: DataFrame) -> DataFrame:
    """Per-type count as a retracting changelog: '+I' for a type's first row,
    then '-U' old and '+U' new for each later row."""
    typed = events.where(F.col("type").isNotNull())
    numbered = running_aggregates(typed, ARRIVAL, {"cnt": Running(F.lit(1))}, keys=["type"], bucket=_bucket())
    cnt = F.col("cnt").cast("bigint")
    steps = F.when(cnt == 1, F.array(F.struct(F.lit("+I").alias("op"), cnt.alias("c")))).otherwise(
        F.array(F.struct(F.lit("-U").alias("op"), (cnt - 1).alias("c")), F.struct(F.lit("+U").alias("op"), cnt.alias("c")))
    )
    return numbered.select("partition", "offset", "type", F.inline(steps)).select(
        "partition", "offset", "op", "type", F.col("c").alias("cnt")
    )


def category_count_changelog(spark: SparkSession, data_dir: str) -> DataFrame:
    return changelog_counts(live_event_decode(spark, data_dir))


def minute_stats(events: DataFrame, delay_ms: int = WATERMARK_DELAY_MS) -> DataFrame:
    """Events per minute, type and province; a row is late (left out) when its
    window end + delay <= the greatest event time among earlier arrivals."""
    kept = events.where(F.col("event_time").isNotNull() & F.col("type").isNotNull() & F.col("province").isNotNull())
    with_max = running_aggregates(
        kept, ARRIVAL, {"_max_before": Running(F.col("event_ms"), "max", inclusive=False)}, bucket=_bucket()
    )
    start = F.floor(F.col("event_ms") / F.lit(MINUTE_MS)).cast("bigint") * F.lit(MINUTE_MS)
    on_time = with_max.withColumn("_ws", start).where(
        ~F.coalesce(F.col("_ws") + F.lit(MINUTE_MS + delay_ms) <= F.col("_max_before"), F.lit(False))
    )
    return on_time.groupBy("_ws", "type", "province").agg(F.count(F.lit(1)).alias("cnt")).select(
        ms_to_timestamp("_ws").alias("ts"), F.col("type").alias("category"), "province", "cnt"
    )


def live_stats_per_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    return minute_stats(live_event_decode(spark, data_dir))


def late_minute_events(events: DataFrame, delay_ms: int = WATERMARK_DELAY_MS) -> DataFrame:
    """The side output of ``minute_stats``: rows left out as late, with the
    window they missed and the watermark in force when they arrived."""
    kept = events.where(F.col("event_time").isNotNull() & F.col("type").isNotNull() & F.col("province").isNotNull())
    with_max = running_aggregates(
        kept, ARRIVAL, {"_max_before": Running(F.col("event_ms"), "max", inclusive=False)}, bucket=_bucket()
    )
    start = F.floor(F.col("event_ms") / F.lit(MINUTE_MS)).cast("bigint") * F.lit(MINUTE_MS)
    late = with_max.withColumn("_ws", start).where(
        F.coalesce(F.col("_ws") + F.lit(MINUTE_MS + delay_ms) <= F.col("_max_before"), F.lit(False))
    )
    return late.select(
        "partition", "offset", "record_time", "event_time", "type", "province", "userid",
        ms_to_timestamp("_ws").alias("window_start"),
        (F.col("_max_before") - F.lit(delay_ms + 1)).alias("watermark"),
    )


def late_live_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live events dropped as late by the per-minute statistics."""
    return late_minute_events(live_event_decode(spark, data_dir))


def live_uv_per_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact distinct users per minute and room category; all rows count."""
    e = live_event_decode(spark, data_dir).where(
        F.col("event_time").isNotNull() & F.col("type").isNotNull() & F.col("userid").isNotNull()
    )
    out = windowed_aggregate(e, "event_time", MINUTE_MS, [F.count_distinct("userid").alias("users")], keys=["type"])
    return out.select("window_start", "type", "users")


def running_type_concat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user, the final value of a list state of lower-cased categories,
    concatenated in arrival order."""
    e = live_event_decode(spark, data_dir).where(F.col("userid").isNotNull() & F.col("type").isNotNull())
    return ordered_concat(e, ["userid"], ARRIVAL, F.lower("type"), bucket=_bucket())


def partition_type_concat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per source partition, categories (case kept) concatenated in offset order."""
    e = live_event_decode(spark, data_dir).where(F.col("type").isNotNull())
    return ordered_concat(e, ["partition"], ["offset"], F.col("type"), bucket=F.floor(F.col("offset") / F.lit(1 << 20)))


def idle_expiring_counts(events: DataFrame, ttl_ms: int = IDLE_TTL_MS) -> DataFrame:
    """Running count per user that restarts when the previous row of the user
    is at least ``ttl_ms`` older (its state expired)."""
    e = events.where(F.col("userid").isNotNull()).withColumn("_t", F.unix_millis("record_time"))
    step = running_aggregates(
        e, ARRIVAL,
        {"_rn": Running(F.lit(1)), "_prev": Running(F.col("_t"), "max", inclusive=False)},
        keys=["userid"], bucket=_bucket(),
    )
    starts = step.withColumn(
        "_start_rn",
        F.when(F.col("_prev").isNull() | (F.col("_t") - F.col("_prev") >= F.lit(ttl_ms)), F.col("_rn")),
    )
    runs = running_aggregates(
        starts, ARRIVAL, {"_last_start": Running(F.col("_start_rn"), "max")}, keys=["userid"], bucket=_bucket()
    )
    return runs.select(
        "partition", "offset", "userid", (F.col("_rn") - F.col("_last_start") + 1).cast("bigint").alias("count")
    )


def ttl_counter(spark: SparkSession, data_dir: str) -> DataFrame:
    return idle_expiring_counts(live_event_decode(spark, data_dir))


def keyed_timers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct (user, fire time) of timers set 15 s after each event."""
    e = live_event_decode(spark, data_dir).where(F.col("userid").isNotNull())
    fire = ms_to_timestamp(F.unix_millis("record_time") + F.lit(TIMER_DELAY_MS))
    return e.select("userid", fire.alias("fire_time")).distinct()


# The per-minute count in Spark SQL over a view of decoded events; it counts
# every row (no lateness rule), so it equals ``minute_stats`` when no row is late.
MINUTE_COUNTS_SQL = """
SELECT window(event_time, '1 minute').start AS ts, type AS category, province, count(*) AS cnt
FROM {view}
WHERE event_time IS NOT NULL AND type IS NOT NULL AND province IS NOT NULL
GROUP BY window(event_time, '1 minute'), type, province
"""


def minute_counts_sql(spark: SparkSession, events: DataFrame, view: str = "live_events") -> DataFrame:
    """Per-minute counts by category and province written as SQL over a view
    (works the same on a streaming view)."""
    events.createOrReplaceTempView(view)
    return spark.sql(MINUTE_COUNTS_SQL.format(view=view))
