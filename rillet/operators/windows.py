"""Time windows, count windows and sessions.

Time windows are half-open ``[start, start + size)`` and aligned to the epoch.
They are expressed with ``F.window`` so the same plan runs on a stream with a
watermark.  Count windows and sessions depend on arrival or time order and are
built on the bucketed running aggregates of ``rillet.operators.ordered``.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rillet.operators.ordered import Running, ordinal, running_aggregates


def _seconds(ms: int) -> str:
    if ms % 1000 == 0:
        return f"{ms // 1000} seconds"
    return f"{ms} milliseconds"


def time_window(ts: str | Column, size_ms: int, slide_ms: int | None = None) -> Column:
    """Epoch-aligned tumbling (or sliding) window struct ``{start, end}``."""
    c = F.col(ts) if isinstance(ts, str) else ts
    if slide_ms is None or slide_ms == size_ms:
        return F.window(c, _seconds(size_ms))
    return F.window(c, _seconds(size_ms), _seconds(slide_ms))


def windowed_aggregate(
    df: DataFrame,
    ts: str | Column,
    size_ms: int,
    aggs: Sequence[Column],
    *,
    keys: Sequence[str] = (),
    slide_ms: int | None = None,
) -> DataFrame:
    """Group rows by keys and time window; output ``keys, window_start,
    window_end, aggs``.  Partial aggregation runs before the shuffle."""
    w = time_window(ts, size_ms, slide_ms).alias("_w")
    grouped = df.groupBy(*keys, w).agg(*aggs)
    measures = [c for c in grouped.columns if c not in set(keys) | {"_w"}]
    return grouped.select(
        *keys, F.col("_w.start").alias("window_start"), F.col("_w.end").alias("window_end"), *measures
    )


def count_windows(
    df: DataFrame,
    size: int,
    order_by: Sequence[str | Column],
    *,
    bucket: Column,
    keys: Sequence[str] = (),
    name: str = "group_no",
) -> DataFrame:
    """Number each row's count window: rows 1..size of a key (in order) are
    group 1, the next ``size`` group 2, and so on.  Adds ``name`` and the
    row's ordinal ``_pos`` (1-based) within the key."""
    out = ordinal(df, order_by, bucket=bucket, keys=keys, name="_pos")
    return out.withColumn(name, F.floor((F.col("_pos") - 1) / F.lit(size)).cast("bigint") + F.lit(1))


def full_count_windows(
    df: DataFrame,
    size: int,
    order_by: Sequence[str | Column],
    aggs: Sequence[Column],
    *,
    bucket: Column,
    keys: Sequence[str] = (),
) -> DataFrame:
    """Aggregate each full count window; an unfinished last window is dropped."""
    numbered = count_windows(df, size, order_by, bucket=bucket, keys=keys)
    return (
        numbered.groupBy(*keys, "group_no")
        .agg(F.count(F.lit(1)).alias("_rows"), *aggs)
        .where(F.col("_rows") == F.lit(size))
        .drop("_rows")
    )


def sessions(
    df: DataFrame,
    time_ms: str,
    gap_ms: int,
    order_by: Sequence[str | Column],
    *,
    bucket: Column,
    keys: Sequence[str] = (),
    name: str = "session_start_ms",
) -> DataFrame:
    """Tag each row with the start time of its session.

    Rows are taken in time order; a session starts at a row whose time is
    more than ``gap_ms`` after the previous row's.  Computed with two running
    maxima (previous time, then latest session start), so no task holds more
    than one bucket of rows, even without keys.
    """
    t = F.col(time_ms)
    step1 = running_aggregates(
        df, order_by, {"_prev_t": Running(t, "max", inclusive=False)}, bucket=bucket, keys=keys
    )
    starts = step1.withColumn(
        "_start_mark",
        F.when(F.col("_prev_t").isNull() | ((t - F.col("_prev_t")) > F.lit(gap_ms)), t),
    )
    step2 = running_aggregates(
        starts, order_by, {name: Running(F.col("_start_mark"), "max", inclusive=True)}, bucket=bucket, keys=keys
    )
    return step2.drop("_prev_t", "_start_mark")


def rank_within(df: DataFrame, partition_by: Sequence[str], order_by: Sequence[Column], name: str = "rank") -> DataFrame:
    """1-based unique rank inside each partition group.  Use on groups of
    bounded size (a count window, an aggregated report)."""
    w = Window.partitionBy(*partition_by).orderBy(*order_by)
    return df.withColumn(name, F.row_number().over(w))
