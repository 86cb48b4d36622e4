"""pulsefold: per-minute downsampling of wearable-sensor recordings on Spark.

Raw smartwatch recordings arrive as decoded headers (``recordings``) plus long
sample tables (``grouped_samples`` for files whose sensors keep separate
clocks, ``flat_samples`` for files with one shared clock).  The library turns
them into per-minute tables, nested per-recording documents, JSON files and
run manifests, and adds quality, rollup and streaming jobs on top.  Every
operator is a ``DataFrame -> DataFrame`` or ``Column -> Column`` function.
"""

__all__ = ["session", "schemas"]
