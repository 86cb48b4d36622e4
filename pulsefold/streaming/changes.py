"""Tables kept current by a stream: each batch stores its changed rows.

A batch writes under its own number, so a batch replayed after a restart
writes the same folders again and nothing is lost or counted twice.  Every
few batches all changes are folded into a base table, so reading does not
grow with the number of batches.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsefold.session import child_names, path_exists

COMPACT_EVERY = 16  # batches whose changes are folded into one base table


def newest(changes: DataFrame, keys: list[str]) -> DataFrame:
    """The newest row per key, with the batch that wrote it."""
    cols = [c for c in changes.columns if c not in (*keys, "batch_id")]
    latest = changes.groupBy(*keys).agg(F.max("batch_id").alias("batch_id"), F.max_by(F.struct(*cols), "batch_id").alias("s"))
    return latest.select(*keys, "batch_id", "s.*")


def summed(parts: DataFrame, keys: list[str]) -> DataFrame:
    """The totals per key of rows that each hold one batch's share, with the last batch that added to them."""
    cols = [c for c in parts.columns if c not in (*keys, "batch_id")]
    return parts.groupBy(*keys).agg(F.max("batch_id").alias("batch_id"), *[F.sum(c).alias(c) for c in cols])


def current(spark: SparkSession, changes: str, last: int | None = None) -> DataFrame | None:
    """The latest base table and the changes since; with ``last``, as of that batch."""
    numbers = lambda name: [int(c.split("=")[1]) for c in child_names(spark, f"{changes}/{name}") if "=" in c]
    bases = [n for n in numbers("base") if (last is None or n < last) and path_exists(spark, f"{changes}/base/upto={n}/_SUCCESS")]
    upto = max(bases, default=-1)
    paths = [f"{changes}/base/upto={upto}"] if bases else []
    paths += [f"{changes}/batches/batch={n}" for n in numbers("batches") if n > upto and (last is None or n <= last)]
    return spark.read.parquet(*paths) if paths else None


def store_changes(batch: DataFrame, batch_id: int, changes: str, keys: list[str],
                  fold: Callable[[DataFrame, list[str]], DataFrame] = newest) -> None:
    """Stores a batch's changed rows; every few batches, ``fold`` makes all of them a new base table."""
    spark = batch.sparkSession
    (batch.withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("overwrite")
     .parquet(f"{changes}/batches/batch={batch_id}"))
    if batch_id % COMPACT_EVERY == COMPACT_EVERY - 1:
        fold(current(spark, changes, batch_id), keys).write.mode("overwrite").parquet(f"{changes}/base/upto={batch_id}")
