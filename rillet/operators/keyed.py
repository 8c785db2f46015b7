"""Latest row per key: the core of upserts, replacing tables and CDC replay.

``latest_per_key`` is a hash aggregate with ``max_by`` on a struct of the
ordering columns.  Partial aggregation runs before the shuffle, so a key that
holds a third of the rows is reduced to one candidate per map task before it
is exchanged; nothing collects a key's rows into one list.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def latest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str | Column],
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """One row per key: the row with the greatest ``order`` (compared as a
    struct, left to right; NULLs lowest).  Output: ``keys`` then ``columns``
    (default: every non-key column)."""
    keys = list(keys)
    cols = [c for c in (columns or df.columns) if c not in keys]
    order_cols = [F.col(o) if isinstance(o, str) else o for o in order]
    picked = F.max_by(F.struct(*[F.col(c) for c in cols]), F.struct(*order_cols)).alias("_row")
    return df.groupBy(*keys).agg(picked).select(*keys, *[F.col(f"_row.{c}").alias(c) for c in cols])


def apply_changes(
    changes: DataFrame,
    keys: Sequence[str],
    order: Sequence[str | Column],
    is_delete: Column,
    columns: Sequence[str],
) -> DataFrame:
    """Replay inserts, updates and deletes: the latest change per key decides;
    a delete removes the key.  The latest is picked first and deletes are
    dropped after, so an old update never brings a deleted row back."""
    marked = changes.withColumn("_deleted", is_delete)
    latest = latest_per_key(marked, keys, order, [*columns, "_deleted"])
    return latest.where(~F.col("_deleted")).drop("_deleted")
