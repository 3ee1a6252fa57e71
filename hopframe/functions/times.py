"""Exact time arithmetic on nanosecond epoch columns (integer floor division, UTC)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NS_PER_DAY = 86_400 * 10**9


def floor_div(x: Column, n: int) -> Column:
    """``floor(x / n)`` for a BIGINT ``x`` in integer arithmetic.

    ``x - pmod(x, n)`` is a multiple of ``n``, so its integer quotient is the floor.
    """
    n = F.lit(n).cast("long")
    return F.call_function("div", x - F.pmod(x, n), n)


def utc_date(ns: Column) -> Column:
    """UTC day of a nanosecond time; 23:59:59.999999999 stays on its day."""
    return F.date_from_unix_date(floor_div(ns, NS_PER_DAY).cast("int"))


def micros_timestamp(ns: Column) -> Column:
    """The instant of a nanosecond time, truncated to microseconds."""
    return F.timestamp_micros(floor_div(ns, 1000))
