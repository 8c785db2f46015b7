"""Event-time watermarks and late rows, decided per arrival.

The watermark in force when a row arrives is the greatest event time among
earlier arrivals (over all keys) minus the delay, minus one millisecond.  A
row is late when its window has already fired: ``window_end + delay + grace
<= max_before``.  Spark's streaming watermark advances once per micro-batch and
drops late rows silently; these helpers decide lateness per row, so a batch
replay, a table run and any micro-batch split give the same answer, and late
rows can go to a side output.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rillet.operators.ordered import Running, running_aggregates


def max_before(
    df: DataFrame,
    time_ms: str | Column,
    order_by: Sequence[str | Column],
    *,
    bucket: Column,
    name: str = "max_before",
) -> DataFrame:
    """Add the greatest ``time_ms`` among rows strictly earlier in the order
    (NULL for the first row)."""
    t = F.col(time_ms) if isinstance(time_ms, str) else time_ms
    return running_aggregates(df, order_by, {name: Running(t, "max", inclusive=False)}, bucket=bucket)


def is_late(window_end_ms: Column, max_before_col: Column, delay_ms: int = 0, grace_ms: int = 0) -> Column:
    """True when the row's window fired before the row arrived."""
    return F.coalesce(window_end_ms + F.lit(delay_ms + grace_ms) <= max_before_col, F.lit(False))
