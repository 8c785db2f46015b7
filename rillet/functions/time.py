"""Epoch-millisecond conversions and calendar formats.

The session runs in UTC (see ``rillet.session``); a zone argument shifts
explicitly where a report is defined in another zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


# Epoch milliseconds of 0001-01-01 and 9999-12-31T23:59:59.999, the range a
# timestamp can hold.
MIN_MS = -62_135_596_800_000
MAX_MS = 253_402_300_799_999


def ms_to_timestamp(ms: str | Column) -> Column:
    """Epoch milliseconds as a timestamp; NULL outside the representable
    range, so a garbage number in a dirty record cannot fail the job."""
    c = _col(ms)
    return F.when(c.between(F.lit(MIN_MS), F.lit(MAX_MS)), F.timestamp_millis(c))


def timestamp_to_ms(ts: str | Column) -> Column:
    return F.unix_millis(_col(ts))


def epoch_format(ms: str | Column, pattern: str, zone: str = "UTC") -> Column:
    """Format epoch milliseconds with a pattern in a zone (default UTC)."""
    ts = ms_to_timestamp(ms)
    if zone != "UTC":
        ts = F.from_utc_timestamp(ts, zone)
    return F.date_format(ts, pattern)


def day_string(ms: str | Column, zone: str = "UTC") -> Column:
    return epoch_format(ms, "yyyyMMdd", zone)


def hour_string(ms: str | Column, zone: str = "UTC") -> Column:
    return epoch_format(ms, "HH", zone)


def zone_day(ts: str | Column, zone: str = "GMT+8") -> Column:
    """A timestamp's calendar day ``yyyy-MM-dd`` in another zone."""
    return F.date_format(F.from_utc_timestamp(_col(ts), zone), "yyyy-MM-dd")


def utc_date(ms: str | Column) -> Column:
    """The UTC date of epoch milliseconds, independent of the session zone."""
    return F.date_from_unix_date(F.floor(_col(ms) / F.lit(86_400_000)).cast("int"))


def floor_ms(ms: str | Column, size_ms: int) -> Column:
    """Start of the epoch-aligned interval of ``size_ms`` holding ``ms``."""
    c = _col(ms)
    return F.floor(c / F.lit(size_ms)).cast("bigint") * F.lit(size_ms)


def processing_time(clock: str | Column | None = None) -> Column:
    """The time a row is processed: the session clock (fixed within a
    micro-batch), or a supplied clock column so runs can be replayed."""
    return F.current_timestamp() if clock is None else _col(clock)
