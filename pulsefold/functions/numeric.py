"""Rounding rules of the minute documents."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def nan_to_null(c: Column) -> Column:
    """Stored NaN means missing; Spark aggregates would propagate it."""
    return F.when(~F.isnan(c), c)


def finite(c: Column) -> Column:
    """Null for NaN and +-infinity, which JSON cannot carry."""
    return F.when(~F.isnan(c) & (F.abs(c) != F.lit(float("inf"))), c)


def round_to_long(c: Column) -> Column:
    """Half-to-even integer rounding (70.5 -> 70, 71.5 -> 72); null stays null."""
    return F.bround(finite(c), 0).try_cast("long")


def round_2dp(c: Column) -> Column:
    """Two decimals as the exact binary double rounds: 2.675 -> 2.67.

    ``format_number`` with a pattern rounds the exact binary value half to
    even, which is what formatting a Python float does; ``bround`` works on a
    decimal image of the double and differs near ties.  Adding 0.0 turns
    -0.0 into 0.0.
    """
    text = F.call_function("format_number", finite(c), F.lit("0.00"))
    return text.try_cast("double") + F.lit(0.0)


def truncate_to_long(c: Column) -> Column:
    """Truncation toward zero: a step sum of 2.75 gives 2."""
    return finite(c).try_cast("long")
