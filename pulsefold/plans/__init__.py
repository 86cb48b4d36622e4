"""End-to-end jobs composed from the operators."""

from pulsefold.plans.flat import FlatJob
from pulsefold.plans.grouped import GroupedJob

__all__ = ["FlatJob", "GroupedJob"]
