"""IPv4 addresses as numbers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_IPV4 = r"^([0-9]{1,3})\.([0-9]{1,3})\.([0-9]{1,3})\.([0-9]{1,3})\z"


def ipv4_to_long(ip: str | Column) -> Column:
    """``a.b.c.d`` -> a*2^24 + b*2^16 + c*2^8 + d; NULL unless the text is
    exactly four dot-separated decimal numbers 0-255 without spaces."""
    c = F.col(ip) if isinstance(ip, str) else ip
    parts = [F.regexp_extract(c, _IPV4, i).try_cast("bigint") for i in range(1, 5)]
    ok = c.rlike(_IPV4)
    for p in parts:
        ok = ok & (p <= F.lit(255))
    value = parts[0] * F.lit(1 << 24) + parts[1] * F.lit(1 << 16) + parts[2] * F.lit(1 << 8) + parts[3]
    return F.when(ok, value)
