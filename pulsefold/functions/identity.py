"""Identifiers written into the documents."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Attribute kinds a grouped file's pin may have to be used as written: the
# decoder hands back text, fixed-length bytes or a 64-bit float; any other
# kind (integers, booleans, arrays) falls back to the fixed text.
PIN_KINDS = ("str", "bytes", "float64")
INVALID_PIN = "InvalidPIN"
UNKNOWN_DEVICE = "unknown"


def resolve_pin(attr_kind: Column, attr_text: Column) -> Column:
    """The participant watch id of a grouped recording, or ``InvalidPIN``."""
    return F.when(attr_kind.isin(*PIN_KINDS), attr_text).otherwise(F.lit(INVALID_PIN))


def resolve_device_id(attr_text: Column) -> Column:
    """The device id of a flat recording, whatever its kind, or ``unknown``."""
    return F.coalesce(attr_text, F.lit(UNKNOWN_DEVICE))
