"""Epoch seconds to UTC timestamps, minute buckets and text labels.

All functions assume the session time zone is UTC (see ``session.use_utc``).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# About the greatest distance from 1970, in seconds, that a timestamp can hold.
# Times further away, as broken clocks write them, count as this far away.
_FURTHEST = 9.2e12


def valid_time(t: Column) -> Column:
    """True for a usable epoch-seconds value: neither null nor NaN."""
    return t.isNotNull() & ~F.isnan(t)


def _held(t: Column) -> Column:
    return F.greatest(F.least(t, F.lit(_FURTHEST)), F.lit(-_FURTHEST))


def epoch_to_timestamp(t: Column) -> Column:
    """Epoch seconds, possibly fractional, to a timestamp; null if unusable."""
    return F.when(valid_time(t), F.timestamp_seconds(_held(t)))


def minute_of(t: Column) -> Column:
    """Epoch seconds floored to the UTC minute, computed exactly.

    The floor is taken on the double itself rather than on a timestamp that
    may already be rounded to microseconds, so 59.9999999 stays in minute 0
    and 60.0 opens minute 1.
    """
    held = _held(t)
    m = F.floor(held / F.lit(60.0))
    m = F.when(m * F.lit(60) > held, m - F.lit(1)).otherwise(m)
    return F.when(valid_time(t), F.timestamp_seconds(m * F.lit(60)))


def floor_minute(ts: Column) -> Column:
    return F.date_trunc("minute", ts)


def iso_minute(ts: Column) -> Column:
    """Record text such as ``2024-01-01T00:58:00Z``."""
    return F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss'Z'")


def hour_label(ts: Column) -> Column:
    """The hour of a time as ``2024-01-01T00:00:00Z``."""
    return F.date_format(F.date_trunc("hour", ts), "yyyy-MM-dd'T'HH:00:00'Z'")


def hour_stamp(ts: Column) -> Column:
    """The hour of a time for file names, as ``20240101-000000``."""
    return F.date_format(F.date_trunc("hour", ts), "yyyyMMdd-HH'0000'")
