"""Minute tables per storage path where a re-upload replaces the earlier one.

A stored table is dealt into buckets by path.  A merge reads and rewrites
only the buckets that hold a path of its new uploads, and then stores a small
index of which merge wrote each bucket last.  Readers follow the newest
index, so they always see one complete state of the table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsefold.plans.flat import FlatJob
from pulsefold.plans.grouped import GroupedJob
from pulsefold.session import child_names, fresh_dir, materialize, path_exists

GROUPED_COLS = ["path", "minute", "recording_id", "heart_rate", "step_count"]
FLAT_COLS = ["path", "minute", "recording_id", "heart_rate", "x", "y", "z", "step_count"]
BUCKETS = 64  # per table; fixed when the table begins


class MinuteTable:
    """The stored minutes and uploads of a table, as its newest complete index gives them."""

    def __init__(self, spark: SparkSession, folder: str, buckets: int = BUCKETS):
        self.spark, self.folder = spark, folder
        done = sorted(v for v in child_names(spark, folder) if path_exists(spark, f"{folder}/{v}/index/_SUCCESS"))
        self.next = f"v{int(done[-1][1:]) + 1 if done else 0:06d}"
        # One entry per bucket: which merge wrote it last, and whether it holds minutes.
        rows = spark.read.parquet(f"{folder}/{done[-1]}/index").collect() if done else []
        self.index = {r.bucket: (r.version, r.has_minutes) for r in rows}
        self.buckets = rows[0].buckets if rows else buckets

    def bucket(self) -> F.Column:
        return F.pmod(F.xxhash64("path"), F.lit(self.buckets)).cast("int")

    def read(self, part: str, schema_of: DataFrame, only: set[int] | None = None) -> DataFrame:
        """Stored ``minutes`` or ``uploads``, of the buckets in ``only`` if given."""
        paths = [f"{self.folder}/{version}/{part}/bucket={b}" for b, (version, has_minutes) in self.index.items()
                 if (only is None or b in only) and (part == "uploads" or has_minutes)]
        if not paths:
            return self.spark.createDataFrame([], schema_of.schema)
        return self.spark.read.schema(schema_of.schema).parquet(*paths)

    def replace(self, minutes: DataFrame, uploads: DataFrame, touched: set[int]) -> None:
        """Stores new contents of the ``touched`` buckets, then the index that makes them current."""
        version = f"{self.folder}/{self.next}"
        for part, rows in (("minutes", minutes), ("uploads", uploads)):
            (rows.withColumn("bucket", self.bucket()).repartition("bucket", F.pmod(F.xxhash64("path"), F.lit(1024)))
             .write.mode("overwrite").partitionBy("bucket").parquet(f"{version}/{part}"))
        filled = set(child_names(self.spark, f"{version}/minutes"))
        self.index |= {b: (self.next, f"bucket={b}" in filled) for b in touched}
        rows = [(b, *entry, self.buckets) for b, entry in self.index.items()]
        self.spark.createDataFrame(rows, "bucket int, version string, has_minutes boolean, buckets int").coalesce(
            1).write.mode("overwrite").parquet(f"{version}/index")


def merge_minutes(spark: SparkSession, table: str, job: GroupedJob | FlatJob, buckets: int = BUCKETS) -> DataFrame:
    """Merge the valid uploads of ``job`` into the stored table and return all its minutes.

    Per path the latest upload (by uploaded_at, then recording_id) among
    stored and new ones keeps all its minutes; those of every other upload of
    that path are deleted, even if the latest one has no minutes at all.  The
    table therefore stores its uploads beside its minutes.  An upload merged
    before, or older than its path's stored one, changes nothing.
    """
    stored = MinuteTable(spark, table, buckets)
    uploads = job.valid.select("path", "recording_id", "uploaded_at")
    minutes = job.minutes_keeping("path", "uploaded_at")
    age = F.struct("uploaded_at", "recording_id")
    held = stored.read("uploads", uploads).select("path", age.alias("held"))
    new = materialize(uploads.join(held, "path", "left").filter(F.col("held").isNull() | (age > F.col("held")))
                      .select(*uploads.columns))
    touched = {r.bucket for r in new.select(stored.bucket().alias("bucket")).distinct().collect()}
    if touched:
        latest = (new.unionByName(stored.read("uploads", uploads, touched)).groupBy("path")
                  .agg(F.max(F.struct("uploaded_at", "recording_id")).alias("u")).select("path", "u.*"))
        fresh = minutes.join(new.select("recording_id"), "recording_id", "left_semi")
        both = fresh.unionByName(stored.read("minutes", minutes, touched))
        stored.replace(both.join(latest.select("path", "recording_id"), ["path", "recording_id"], "left_semi"),
                       latest, touched)
    return stored.read("minutes", minutes)


def read_minute_table(spark: SparkSession, table: str, schema_of: DataFrame) -> DataFrame:
    """The current minutes of a stored table; none if it does not exist yet."""
    return MinuteTable(spark, table).read("minutes", schema_of)


def upsert_grouped_minutes(spark: SparkSession, folder: str,
                           table: str | None = None) -> DataFrame:
    """Merge every valid grouped upload into the stored minute table."""
    table = table or fresh_dir(spark, "grouped-minutes")
    merged = merge_minutes(spark, table, GroupedJob.from_folder(spark, folder))
    return merged.select(*GROUPED_COLS)


def upsert_flat_minutes(spark: SparkSession, folder: str,
                        table: str | None = None) -> DataFrame:
    table = table or fresh_dir(spark, "flat-minutes")
    merged = merge_minutes(spark, table, FlatJob.from_folder(spark, folder))
    return merged.select(*FLAT_COLS)
