"""Continuous discovery of listed landing objects.

The listing arrives as a stream of files.  ``dropDuplicates`` on the object
id keeps every id seen so far in the checkpointed state store, so an object
listed again, in the same or a later batch, or after a restart, never yields
a second row.  The state holds one small entry per object ever seen; that is
what "report each object once" requires.  The file sink's commit log makes
the output exactly-once across restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsefold.functions.paths import flat_accepts, grouped_accepts
from pulsefold.schemas import LANDING_FILES


def discovered(listing: DataFrame) -> DataFrame:
    """Each new object once, with which job would accept it."""
    return listing.dropDuplicates(["file_id"]).select(
        "file_id", "path", "modified_at",
        grouped_accepts(F.col("path")).alias("grouped_accepted"),
        flat_accepts(F.col("path")).alias("flat_accepted"))


def stream_landing_discovery(spark: SparkSession, listing_dir: str, state: str,
                             files_per_batch: int = 1) -> DataFrame:
    """Drain the listing files in ``listing_dir``; return every discovered object."""
    listing = (spark.readStream.schema(LANDING_FILES)
               .option("maxFilesPerTrigger", files_per_batch).parquet(listing_dir))
    q = (discovered(listing).writeStream.format("parquet").outputMode("append")
         .option("checkpointLocation", f"{state}/progress")
         .option("path", f"{state}/objects").trigger(availableNow=True).start())
    q.awaitTermination()
    return spark.read.parquet(f"{state}/objects")
