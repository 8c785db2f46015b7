"""CDN access-log jobs: parsing, keyed running totals, routing, time and count
windows, sessions, watermarks and late rows, retention.

Input lines are ``time,domain,traffic`` with ``time`` in epoch ms, in arrival
order by ``seq``.  Only valid rows (see ``parse_access_lines``) feed the jobs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rillet.functions.numbers import double_text
from rillet.functions.text import trim_blanks
from rillet.functions.time import ms_to_timestamp
from rillet.operators.lateness import is_late, max_before
from rillet.operators.ordered import DEFAULT_BUCKET_ROWS, Running, row_bucket, running_aggregates
from rillet.operators.windows import full_count_windows, count_windows, rank_within, sessions, windowed_aggregate
from rillet.session import configure
from rillet.sources.tables import read_table

WINDOW_MS = 5_000
# Domains the routing examples single out.
ROUTE_DOMAIN_1 = "img01.cdn-alder.example"
ROUTE_DOMAIN_2 = "img01.cdn-isquin.example"
LARGE_TRAFFIC = 4000.0


# ---------------------------------------------------------------- parsing

def parse_access_lines(lines: DataFrame) -> DataFrame:
    """``(seq, line)`` -> ``seq, ok, reason, time, domain, traffic``.

    The line is split on ',' and each field trimmed of spaces and tabs.  The
    first failing check gives the reason: fewer than 3 fields
    ('too_few_fields'), time not an optionally signed integer ('bad_time'),
    empty domain ('empty_domain'), traffic not digits with an optional
    fraction ('bad_traffic').  Extra fields are ignored.  Bad lines are kept
    with NULL values so they can be quarantined.
    """
    fields = F.split(F.col("line"), ",", -1)
    f1 = trim_blanks(F.try_element_at(fields, F.lit(1)))
    f2 = trim_blanks(F.try_element_at(fields, F.lit(2)))
    f3 = trim_blanks(F.try_element_at(fields, F.lit(3)))
    time = f1.try_cast("bigint")
    reason = (
        F.when(F.size(fields) < 3, F.lit("too_few_fields"))
        .when(~f1.rlike(r"^[+-]?[0-9]+\z") | time.isNull(), F.lit("bad_time"))
        .when(f2 == F.lit(""), F.lit("empty_domain"))
        .when(~f3.rlike(r"^[0-9]+(\.[0-9]+)?\z"), F.lit("bad_traffic"))
    )
    ok = reason.isNull()
    return lines.select(
        F.col("seq").cast("bigint").alias("seq"),
        ok.alias("ok"),
        reason.alias("reason"),
        F.when(ok, time).alias("time"),
        F.when(ok, F.lower(f2)).alias("domain"),
        F.when(ok, f3.try_cast("double")).alias("traffic"),
    )


def valid_rows(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("ok")).select("seq", "time", "domain", "traffic")


def access_line_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    configure(spark)
    return parse_access_lines(read_table(spark, data_dir, "access_lines"))


def access_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid access rows with ``ts`` (event time) added."""
    return valid_rows(access_line_parse(spark, data_dir)).withColumn("ts", ms_to_timestamp("time"))


# ---------------------------------------------------------------- keyed

def running_totals(rows: DataFrame, bucket_rows: int = DEFAULT_BUCKET_ROWS) -> DataFrame:
    return running_aggregates(
        rows, ["seq"], {"running_total": Running(F.col("traffic"))}, keys=["domain"], bucket=row_bucket("seq", bucket_rows)
    ).select("seq", "domain", "running_total")


def running_traffic_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each row, the traffic of its domain so far in arrival order."""
    return running_totals(access_rows(spark, data_dir))


def domain_totals(rows: DataFrame) -> DataFrame:
    """Traffic and rows per domain; ``time`` is the first row's (smallest seq),
    as a keyed sum keeps the first record's other fields."""
    return rows.groupBy("domain").agg(
        F.sum("traffic").alias("traffic"),
        F.count(F.lit(1)).alias("rows"),
        F.min_by("time", "seq").alias("time"),
    )


def domain_traffic_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return domain_totals(access_rows(spark, data_dir))


def large_transfers(spark: SparkSession, data_dir: str, threshold: float = LARGE_TRAFFIC) -> DataFrame:
    """Rows with traffic strictly above the threshold."""
    return access_rows(spark, data_dir).where(F.col("traffic") > F.lit(threshold)).select("seq", "time", "domain", "traffic")


# ---------------------------------------------------------------- routing

def expand_rows(rows: DataFrame, domain: str = ROUTE_DOMAIN_1) -> DataFrame:
    """One row for the chosen domain; two labelled rows for any other."""
    items = F.when(
        F.col("domain") == F.lit(domain),
        F.array(F.struct(F.lit(1).alias("n"), F.col("domain").alias("text"))),
    ).otherwise(
        F.array(
            F.struct(F.lit(1).alias("n"), F.concat(F.lit("--domain--"), F.col("domain")).alias("text")),
            F.struct(F.lit(2).alias("n"), F.concat(F.lit("--traffic--"), double_text("traffic")).alias("text")),
        )
    )
    return rows.select("seq", F.inline(items))


def conditional_expand(spark: SparkSession, data_dir: str) -> DataFrame:
    return expand_rows(access_rows(spark, data_dir))


def route_tag(domain_col: str = "domain"):
    """First match wins: 'd1', then 'd2', else 'main'."""
    d = F.col(domain_col)
    return (
        F.when(d == F.lit(ROUTE_DOMAIN_1), F.lit("d1"))
        .when(d == F.lit(ROUTE_DOMAIN_2), F.lit("d2"))
        .otherwise(F.lit("main"))
    )


def route_access_by_domain(spark: SparkSession, data_dir: str) -> DataFrame:
    return access_rows(spark, data_dir).select("seq", route_tag().alias("tag"))


def domain_partition_id():
    d = F.col("domain")
    return F.when(d == F.lit(ROUTE_DOMAIN_1), F.lit(0)).when(d == F.lit(ROUTE_DOMAIN_2), F.lit(1)).otherwise(F.lit(2))


def place_by_domain(rows: DataFrame) -> DataFrame:
    """Physically place rows in exactly three partitions by the domain map."""
    tagged = rows.withColumn("partition_id", domain_partition_id())
    return tagged.repartitionById(3, F.col("partition_id"))


def custom_domain_partition(spark: SparkSession, data_dir: str) -> DataFrame:
    return place_by_domain(access_rows(spark, data_dir)).select("seq", "partition_id")


# ---------------------------------------------------------------- time windows

def _sum_rows():
    return [F.sum("traffic").alias("traffic"), F.count(F.lit(1)).alias("rows")]


def tumble_all_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    return windowed_aggregate(access_rows(spark, data_dir), "ts", WINDOW_MS, _sum_rows())


def tumble_domain_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    return windowed_aggregate(access_rows(spark, data_dir), "ts", WINDOW_MS, _sum_rows(), keys=["domain"])


def sliding_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """10 s windows every 5 s: each row lies in two windows."""
    return windowed_aggregate(access_rows(spark, data_dir), "ts", 10_000, _sum_rows(), slide_ms=5_000)


def window_average_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    return windowed_aggregate(
        access_rows(spark, data_dir), "ts", 10_000,
        [F.avg("traffic").alias("avg_traffic"), F.count(F.lit(1)).alias("rows")], keys=["domain"],
    )


def window_distinct_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact distinct domains per 5 s window (not an estimate)."""
    return windowed_aggregate(
        access_rows(spark, data_dir), "ts", WINDOW_MS, [F.count_distinct("domain").alias("domains")]
    )


def _java_timestamp_text(ts):
    """``yyyy-MM-dd HH:mm:ss.f``: fraction without trailing zeros, at least one digit."""
    ms = F.pmod(F.unix_millis(ts), F.lit(1000))
    frac = F.when(ms == 0, F.lit("0")).otherwise(F.regexp_replace(F.lpad(ms.cast("string"), 3, "0"), "0+$", ""))
    return F.concat(F.date_format(ts, "yyyy-MM-dd HH:mm:ss"), F.lit("."), frac)


# Report line of the distinct-count window job (Chinese labels, kept exactly):
# '窗口:【<start>,<end>】，UV是：<count>'.
UV_REPORT_PREFIX = "窗口:【"
UV_REPORT_MIDDLE = "】，UV是："


def window_uv_report(spark: SparkSession, data_dir: str) -> DataFrame:
    d = window_distinct_domains(spark, data_dir)
    report = F.concat(
        F.lit(UV_REPORT_PREFIX), _java_timestamp_text(F.col("window_start")), F.lit(","),
        _java_timestamp_text(F.col("window_end")), F.lit(UV_REPORT_MIDDLE), F.col("domains").cast("string"),
    )
    return d.select("window_start", report.alias("report"))


def window_traffic_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each domain's 5 s window handed over whole: traffic values and seqs in
    arrival order."""
    rows = access_rows(spark, data_dir)
    ordered = F.array_sort(F.collect_list(F.struct("seq", "traffic")))
    out = windowed_aggregate(rows, "ts", WINDOW_MS, [ordered.alias("_l")], keys=["domain"])
    return out.select(
        "domain", "window_start",
        F.transform("_l", lambda s: s["traffic"]).alias("traffics"),
        F.transform("_l", lambda s: s["seq"]).alias("seqs"),
    )


# ---------------------------------------------------------------- sessions

def session_totals(rows: DataFrame, gap_ms: int = 5_000, bucket_ms: int = 3_600_000) -> DataFrame:
    tagged = sessions(rows, "time", gap_ms, ["time", "seq"], bucket=F.floor(F.col("time") / F.lit(bucket_ms)))
    return tagged.groupBy("session_start_ms").agg(
        F.max("time").alias("_last"), F.sum("traffic").alias("traffic"), F.count(F.lit(1)).alias("rows")
    ).select(
        ms_to_timestamp("session_start_ms").alias("session_start"),
        ms_to_timestamp(F.col("_last") + F.lit(gap_ms)).alias("session_end"),
        "traffic", "rows",
    )


def session_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions over all domains that close after 5 s without rows."""
    return session_totals(access_rows(spark, data_dir))


def domain_sessions(rows: DataFrame, gap_ms: int = 5_000, bucket_ms: int = 3_600_000) -> DataFrame:
    """Sessions per domain: a domain's session ends after ``gap_ms`` without
    rows of that domain."""
    tagged = sessions(rows, "time", gap_ms, ["time", "seq"], bucket=F.floor(F.col("time") / F.lit(bucket_ms)),
                      keys=["domain"])
    return tagged.groupBy("domain", "session_start_ms").agg(
        F.max("time").alias("_last"), F.sum("traffic").alias("traffic"), F.count(F.lit(1)).alias("rows")
    ).select(
        "domain",
        ms_to_timestamp("session_start_ms").alias("session_start"),
        ms_to_timestamp(F.col("_last") + F.lit(gap_ms)).alias("session_end"),
        "traffic", "rows",
    )


def domain_session_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Traffic per domain and session of that domain's activity (5 s gap)."""
    return domain_sessions(access_rows(spark, data_dir))


# ---------------------------------------------------------------- count windows

def count_window_sums(rows: DataFrame, size: int, keys=(), bucket_rows: int = DEFAULT_BUCKET_ROWS) -> DataFrame:
    return full_count_windows(
        rows, size, ["seq"],
        [F.min("seq").alias("first_seq"), F.max("seq").alias("last_seq"), F.sum("traffic").alias("traffic")],
        bucket=row_bucket("seq", bucket_rows), keys=keys,
    )


def count_window_domain(spark: SparkSession, data_dir: str) -> DataFrame:
    return count_window_sums(access_rows(spark, data_dir), 5, keys=["domain"]).select(
        "domain", "group_no", "first_seq", "last_seq", "traffic")


def count_window_global(spark: SparkSession, data_dir: str) -> DataFrame:
    return count_window_sums(access_rows(spark, data_dir), 5).select("group_no", "first_seq", "last_seq", "traffic")


def average_every(rows: DataFrame, n: int = 3, bucket_rows: int = DEFAULT_BUCKET_ROWS) -> DataFrame:
    return full_count_windows(
        rows, n, ["seq"], [F.avg("traffic").alias("avg_traffic")], bucket=row_bucket("seq", bucket_rows), keys=["domain"]
    ).select("domain", "group_no", "avg_traffic")


def average_every_three(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per domain, the mean of every three consecutive rows (state cleared after)."""
    return average_every(access_rows(spark, data_dir), 3)


def sorted_fives(rows: DataFrame, size: int = 5, bucket_rows: int = DEFAULT_BUCKET_ROWS) -> DataFrame:
    numbered = count_windows(rows, size, ["seq"], bucket=row_bucket("seq", bucket_rows))
    # A group holds at most ``size`` rows, so this window is bounded.
    group_rows = F.count(F.lit(1)).over(Window.partitionBy("group_no"))
    kept = numbered.withColumn("_n", group_rows).where(F.col("_n") == F.lit(size))
    ranked = rank_within(kept, ["group_no"], [F.col("traffic").desc(), F.col("seq").asc()], name="position")
    return ranked.select("group_no", F.col("position").cast("int"), "seq", "traffic")


def window_sorted_fives(spark: SparkSession, data_dir: str) -> DataFrame:
    return sorted_fives(access_rows(spark, data_dir))


# ---------------------------------------------------------------- watermarks

def with_arrival_watermark(rows: DataFrame, bucket_rows: int = DEFAULT_BUCKET_ROWS) -> DataFrame:
    return max_before(rows, "time", ["seq"], bucket=row_bucket("seq", bucket_rows), name="max_before")


def watermark_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each row with the zero-delay watermark in force when it arrived."""
    w = with_arrival_watermark(access_rows(spark, data_dir))
    return w.select("seq", "time", (F.col("max_before") - F.lit(1)).alias("watermark"))


def _tag_windows(rows: DataFrame, grace_ms: int, bucket_rows: int) -> DataFrame:
    w = with_arrival_watermark(rows, bucket_rows)
    start = F.floor(F.col("time") / F.lit(WINDOW_MS)).cast("bigint") * F.lit(WINDOW_MS)
    return w.withColumn("_wstart", start).withColumn(
        "late", is_late(F.col("_wstart") + F.lit(WINDOW_MS), F.col("max_before"), 0, grace_ms)
    )


def window_sums_on_time(rows: DataFrame, grace_ms: int = 0, bucket_rows: int = DEFAULT_BUCKET_ROWS) -> DataFrame:
    tagged = _tag_windows(rows, grace_ms, bucket_rows).where(~F.col("late"))
    return tagged.groupBy("domain", "_wstart").agg(*_sum_rows()).select(
        "domain",
        ms_to_timestamp("_wstart").alias("window_start"),
        ms_to_timestamp(F.col("_wstart") + F.lit(WINDOW_MS)).alias("window_end"),
        "traffic", "rows",
    )


def late_rows(rows: DataFrame, grace_ms: int = 0, bucket_rows: int = DEFAULT_BUCKET_ROWS) -> DataFrame:
    tagged = _tag_windows(rows, grace_ms, bucket_rows).where(F.col("late"))
    return tagged.select(
        "seq", "domain", "time", "traffic",
        ms_to_timestamp("_wstart").alias("window_start"),
        (F.col("max_before") - F.lit(1)).alias("watermark"),
    )


def event_time_window_sums(spark: SparkSession, data_dir: str) -> DataFrame:
    """5 s event-time sums, zero delay; late rows left out (see late_access_rows)."""
    return window_sums_on_time(access_rows(spark, data_dir))


def late_access_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The side output of event_time_window_sums: rows whose window had fired."""
    return late_rows(access_rows(spark, data_dir))


def allowed_lateness_sums(spark: SparkSession, data_dir: str) -> DataFrame:
    """As event_time_window_sums, but rows up to 60 s past the watermark still count."""
    return window_sums_on_time(access_rows(spark, data_dir), grace_ms=60_000)


# ---------------------------------------------------------------- retention

RETENTION_CUTOFF = "2026-06-01 09:00:00"


def rollup_before(rows: DataFrame, cutoff_ms: int | None = None, cutoff: str = RETENTION_CUTOFF) -> DataFrame:
    """Rows at or after the cut-off stay raw; older rows become hourly totals
    per domain.  Totals of traffic and rows are preserved."""
    cut = F.lit(cutoff_ms) if cutoff_ms is not None else F.unix_millis(F.to_timestamp(F.lit(cutoff)))
    raw = rows.where(F.col("time") >= cut).select(
        F.lit("raw").alias("kind"), F.col("seq"), "domain", ms_to_timestamp("time").alias("time_start"),
        "traffic", F.lit(1).cast("bigint").alias("rows"),
    )
    hour = F.floor(F.col("time") / F.lit(3_600_000)).cast("bigint") * F.lit(3_600_000)
    old = rows.where(F.col("time") < cut).groupBy("domain", hour.alias("_h")).agg(*_sum_rows()).select(
        F.lit("rollup").alias("kind"), F.lit(None).cast("bigint").alias("seq"), "domain",
        ms_to_timestamp("_h").alias("time_start"), "traffic", "rows",
    )
    return raw.unionByName(old)


def retention_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    return rollup_before(access_rows(spark, data_dir))


# ---------------------------------------------------------------- archive

def access_log_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the raw access lines, unchanged, into rolling text files in a
    new folder and read the completed files back."""
    from rillet.session import new_work_path
    from rillet.streaming.jobs import archive_lines_job, run_until_done, table_stream

    configure(spark)
    root = new_work_path(spark, "access_log_archive")
    run_until_done(archive_lines_job(table_stream(spark, data_dir, "access_lines"), f"{root}/files", f"{root}/checkpoint"))
    return spark.read.option("lineSep", "\n").text(f"{root}/files").select(F.col("value").alias("line"))


# ---------------------------------------------------------------- cross-check SQL
# Independent statements of the access-log jobs in portable SQL (DuckDB
# dialect), over a view ``access_lines``; tests compare the jobs with them.

PARSED_ACCESS_LINES_SQL = """
WITH f AS (
  SELECT seq, string_split(line, ',') AS p FROM access_lines
), t AS (
  SELECT seq, len(p) AS n,
         trim(p[1], ' ' || chr(9)) AS f1, trim(p[2], ' ' || chr(9)) AS f2, trim(p[3], ' ' || chr(9)) AS f3
  FROM f
), r AS (
  SELECT seq, f1, f2, f3,
         CASE WHEN n < 3 THEN 'too_few_fields'
              WHEN NOT regexp_full_match(f1, '[+-]?[0-9]+') OR TRY_CAST(f1 AS BIGINT) IS NULL THEN 'bad_time'
              WHEN f2 = '' THEN 'empty_domain'
              WHEN NOT regexp_full_match(f3, '[0-9]+([.][0-9]+)?') THEN 'bad_traffic' END AS reason
  FROM t
)
SELECT seq, reason IS NULL AS ok, reason,
       CASE WHEN reason IS NULL THEN CAST(f1 AS BIGINT) END AS time,
       CASE WHEN reason IS NULL THEN lower(f2) END AS domain,
       CASE WHEN reason IS NULL THEN CAST(f3 AS DOUBLE) END AS traffic
FROM r
"""

_VALID_ROWS = "(SELECT seq, time, domain, traffic FROM (" + PARSED_ACCESS_LINES_SQL + ") WHERE ok)"

LARGE_TRANSFERS_SQL = f"SELECT seq, time, domain, traffic FROM {_VALID_ROWS} WHERE traffic > 4000"

DOMAIN_TOTALS_SQL = f"""
SELECT domain, sum(traffic) AS traffic, count(*) AS rows, arg_min(time, seq) AS time
FROM {_VALID_ROWS} GROUP BY domain
"""

RUNNING_DOMAIN_TOTALS_SQL = f"""
SELECT seq, domain, sum(traffic) OVER (PARTITION BY domain ORDER BY seq
                                       ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running_total
FROM {_VALID_ROWS}
"""

ROUTE_TAGS_SQL = f"""
SELECT seq, CASE WHEN domain = '{ROUTE_DOMAIN_1}' THEN 'd1' WHEN domain = '{ROUTE_DOMAIN_2}' THEN 'd2'
                 ELSE 'main' END AS tag
FROM {_VALID_ROWS}
"""

TUMBLING_TRAFFIC_SQL = f"""
SELECT make_timestamp(w * 1000) AS window_start, make_timestamp((w + 5000) * 1000) AS window_end,
       sum(traffic) AS traffic, count(*) AS rows
FROM (SELECT (time // 5000) * 5000 AS w, traffic FROM {_VALID_ROWS}) GROUP BY w
"""

TUMBLING_DOMAIN_TRAFFIC_SQL = f"""
SELECT domain, make_timestamp(w * 1000) AS window_start, make_timestamp((w + 5000) * 1000) AS window_end,
       sum(traffic) AS traffic, count(*) AS rows
FROM (SELECT domain, (time // 5000) * 5000 AS w, traffic FROM {_VALID_ROWS}) GROUP BY domain, w
"""

WINDOW_DISTINCT_DOMAINS_SQL = f"""
SELECT make_timestamp(w * 1000) AS window_start, make_timestamp((w + 5000) * 1000) AS window_end,
       count(DISTINCT domain) AS domains
FROM (SELECT (time // 5000) * 5000 AS w, domain FROM {_VALID_ROWS}) GROUP BY w
"""

COUNT_WINDOW_GLOBAL_SQL = f"""
SELECT g AS group_no, min(seq) AS first_seq, max(seq) AS last_seq, sum(traffic) AS traffic
FROM (SELECT seq, traffic, (row_number() OVER (ORDER BY seq) - 1) // 5 + 1 AS g FROM {_VALID_ROWS})
GROUP BY g HAVING count(*) = 5
"""
