"""Running aggregates over an arrival order, without a single-task window.

Stream jobs emit per record: "the total so far", "the row's position in its
key", "the largest time seen before this row".  The obvious plan,
``Window.partitionBy(key).orderBy(seq)``, puts every row of a key into one
task, and with no key at all it puts the whole table into one task.  A hot key
that holds a third of the rows would then be a single sort of a third of the
data.

Instead the order is cut into *buckets*, consecutive ranges of the leading
order column:

1. rows are shuffled once on ``(key, bucket)`` and each bucket runs an
   ordinary window that holds one bucket only;
2. each bucket's total is aggregated from that windowed frame, and the small
   per-bucket table gets an exclusive prefix over earlier buckets;
3. the prefix is joined back to the rows of its bucket (adaptive execution
   broadcasts it when small) and added to the in-bucket value.

A hot key is therefore spread over as many tasks as it has buckets, and a
global order over as many tasks as there are buckets.  The bucket expression
must be non-decreasing in the order, e.g. ``floor(seq / width)`` or the hour
of the first order column.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BUCKET_ROWS = 1 << 20


@dataclass(frozen=True)
class Running:
    """One running aggregate: ``kind`` is 'sum', 'count' or 'max';
    ``inclusive`` says whether the current row counts."""

    value: Column
    kind: str = "sum"
    inclusive: bool = True


def _combine(kind: str):
    return {"sum": F.sum, "count": F.sum, "max": F.max, "min": F.min}[kind]


def running_aggregates(
    df: DataFrame,
    order_by: Sequence[str | Column],
    specs: dict[str, Running],
    *,
    bucket: Column,
    keys: Sequence[str] = (),
) -> DataFrame:
    """Add one column per spec holding the running aggregate of its value over
    the rows of the same ``keys`` that come no later in ``order_by``.

    ``order_by`` must be a total order within a key; ``bucket`` a
    non-decreasing function of it.  Keys are compared null-safely.

    Plan: one shuffle of the rows on ``(keys, bucket)`` and a window inside
    each bucket; the per-bucket totals are aggregated from that same windowed
    frame (so the shuffle is reused, not repeated, and the input is read
    once), prefixed over earlier buckets on the small totals table, and joined
    back to the rows of their bucket.
    """
    keys = list(keys)
    names = list(specs)
    base = df.withColumn("_bkt", bucket)
    for n in names:
        base = base.withColumn(f"_v_{n}", specs[n].value)

    order_cols = [F.col(o) if isinstance(o, str) else o for o in order_by]
    in_bucket = Window.partitionBy(*keys, "_bkt").orderBy(*order_cols)
    upto_row = in_bucket.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before_row = in_bucket.rowsBetween(Window.unboundedPreceding, -1)

    def window_agg(n: str, frame):
        kind = specs[n].kind
        return (F.count(f"_v_{n}") if kind == "count" else _combine(kind)(f"_v_{n}")).over(frame)

    within = base
    for n in names:
        within = within.withColumn(f"_ii_{n}", window_agg(n, upto_row))
        within = within.withColumn(f"_in_{n}", F.col(f"_ii_{n}") if specs[n].inclusive else window_agg(n, before_row))

    # Bucket totals read the window's inclusive value (the last row's for
    # sums and counts), so this branch shares the shuffled, windowed frame.
    last = F.struct(*order_cols)
    per_bucket = within.groupBy(*keys, "_bkt").agg(
        *[
            (F.max_by(f"_ii_{n}", last) if specs[n].kind in ("sum", "count") else _combine(specs[n].kind)(f"_ii_{n}")).alias(f"_t_{n}")
            for n in names
        ]
    )
    earlier = Window.partitionBy(*keys).orderBy("_bkt").rowsBetween(Window.unboundedPreceding, -1)
    carry = per_bucket.select(
        *[F.col(k).alias(f"_ck_{i}") for i, k in enumerate(keys)],
        F.col("_bkt").alias("_cbkt"),
        *[_combine(specs[n].kind)(f"_t_{n}").over(earlier).alias(f"_c_{n}") for n in names],
    )
    cond = within["_bkt"] == F.col("_cbkt")
    for i, k in enumerate(keys):
        cond = cond & within[k].eqNullSafe(F.col(f"_ck_{i}"))
    out = within.join(carry, cond, "left")

    for n in names:
        kind = specs[n].kind
        carried, inside = F.col(f"_c_{n}"), F.col(f"_in_{n}")
        if kind in ("sum", "count"):
            total = F.coalesce(carried, F.lit(0)) + F.coalesce(inside, F.lit(0))
        elif kind == "max":
            total = F.greatest(carried, inside)
        else:
            total = F.least(carried, inside)
        out = out.withColumn(n, total)
    drop = ["_bkt", "_cbkt", *[f"_ck_{i}" for i in range(len(keys))]]
    drop += [f"_{p}_{n}" for n in names for p in ("v", "c", "in", "ii")]
    return out.drop(*drop)


def row_bucket(seq: str | Column, rows_per_bucket: int = DEFAULT_BUCKET_ROWS) -> Column:
    """Bucket for a dense arrival number such as a line number."""
    c = F.col(seq) if isinstance(seq, str) else seq
    return F.floor(c / F.lit(rows_per_bucket))


def time_bucket(ts: str | Column, width_ms: int = 3_600_000) -> Column:
    """Bucket for an order that starts with a timestamp."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.floor(F.unix_millis(c) / F.lit(width_ms))


def ordinal(
    df: DataFrame,
    order_by: Sequence[str | Column],
    *,
    bucket: Column,
    keys: Sequence[str] = (),
    name: str = "ordinal",
) -> DataFrame:
    """1-based position of each row within its key in ``order_by``."""
    return running_aggregates(
        df, order_by, {name: Running(F.lit(1), "sum", True)}, bucket=bucket, keys=keys
    ).withColumn(name, F.col(name).cast("bigint"))


def ordered_concat(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    text: Column,
    *,
    bucket: Column,
    out: str = "concat",
    count_out: str = "rows",
) -> DataFrame:
    """Concatenate ``text`` per key in ``order_by`` order, without separator.

    Pieces are first joined inside each ``(key, bucket)`` so that the sort of
    a hot key is spread over its buckets; the final step only joins one piece
    per bucket in bucket order.
    """
    keys = list(keys)
    order_struct = F.struct(*[F.col(c) for c in order_by], text.alias("_t"))
    partial = (
        df.withColumn("_bkt", bucket)
        .groupBy(*keys, "_bkt")
        .agg(
            F.array_join(F.transform(F.array_sort(F.collect_list(order_struct)), lambda s: s["_t"]), "").alias("_piece"),
            F.count(F.lit(1)).alias("_n"),
        )
    )
    return partial.groupBy(*keys).agg(
        F.array_join(
            F.transform(F.array_sort(F.collect_list(F.struct("_bkt", "_piece"))), lambda s: s["_piece"]), ""
        ).alias(out),
        F.sum("_n").cast("bigint").alias(count_out),
    )
