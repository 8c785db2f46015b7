"""Money and number formats."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def cents(amount: str | Column) -> Column:
    """An amount rounded half-up to cents as an exact decimal(18,2).

    Spark rounds a double through its shortest decimal text, so 147.825
    becomes 147.83; summing the decimals is then exact and order-free.
    """
    return F.round(_col(amount), 2).cast("decimal(18,2)")


def exact_money_sum(amount: str | Column) -> Column:
    """Sum of per-row cents, exact, returned as double."""
    return F.sum(cents(amount)).cast("double")


def double_text(x: str | Column) -> Column:
    """A double as Java prints it: shortest round-trip digits, at least one
    fractional digit, scientific form from 10^7 up ('1.0E7')."""
    return _col(x).cast("string")
