"""Jobs over stored HDF5 files that nobody has decoded yet.

The files' headers and samples take the shape of the decoded tables, so the
grouped and the flat job run on them unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsefold.functions.paths import base_name, flat_accepts, grouped_accepts, named_output_path
from pulsefold.operators.documents import name_uses, with_text
from pulsefold.plans.export import stage, write_documents_of
from pulsefold.plans.flat import FlatJob
from pulsefold.plans.grouped import GroupedJob
from pulsefold.session import fresh_dir, materialize, use_utc
from pulsefold.sources.hdf5 import scan_headers, scan_samples


def _files(spark: SparkSession, folder: str, layout: str) -> DataFrame:
    """Stored files of one layout whose name its job accepts."""
    accepts = grouped_accepts if layout == "grouped" else flat_accepts
    files = spark.read.parquet(f"{folder}/stored_files.parquet")
    return files.filter((F.col("layout") == layout) & accepts(F.col("path")))


def scan_grouped_files(spark: SparkSession, folder: str) -> DataFrame:
    """Sample rows of the three sensors of every grouped file that decodes."""
    return scan_samples(_files(spark, folder, "grouped"), "grouped")


def scan_flat_files(spark: SparkSession, folder: str) -> DataFrame:
    """Sample rows of the six parallel arrays of every flat file that decodes."""
    return scan_samples(_files(spark, folder, "flat"), "flat")


def scan_recording_headers(spark: SparkSession, folder: str) -> DataFrame:
    """Root group, identity attribute, groups and datasets of every file, or its error."""
    grouped, flat = (scan_headers(_files(spark, folder, layout), layout).withColumn("layout", F.lit(layout))
                     for layout in ("grouped", "flat"))
    return grouped.unionByName(flat)


def _recordings(files: DataFrame, layout: str) -> DataFrame:
    # Stored files carry no upload time.
    names = files.select("file_id", "path", "layout", "output", F.lit(None).cast("timestamp").alias("uploaded_at"))
    return materialize(scan_headers(files, layout).join(names, "file_id").withColumnRenamed("file_id", "recording_id"))


def convert_stored_files(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Stored files of both layouts as JSON documents under the names asked for.

    Returns one status row per file, read from the table ``<root>/_manifest``.
    A file that does not decode or validate leaves no document; nor do files
    that would share a name.
    """
    use_utc(spark)
    root = root or fresh_dir(spark, "converted")
    files = {layout: _files(spark, folder, layout) for layout in ("grouped", "flat")}
    samples = {k: scan_samples(v, k).withColumnRenamed("file_id", "recording_id") for k, v in files.items()}
    output = F.col("output")
    g = GroupedJob(_recordings(files["grouped"], "grouped"), samples["grouped"],
                   out_path=named_output_path(output, F.col("pwid"), F.col("first_minute")))
    f = FlatJob(_recordings(files["flat"], "flat"), samples["flat"], out_path=F.concat(
        output, F.lit("/"), F.replace(base_name(F.col("path")), F.lit(".hdf5"), F.lit(".json"))))
    cols = ["recording_id", "layout", "device", "path", "reason"]
    both = (g.manifest.withColumn("layout", F.lit("grouped")).withColumnRenamed("pwid", "device").select(*cols)
            .unionByName(f.manifest.withColumn("layout", F.lit("flat"))
                         .withColumnRenamed("device_id", "device").select(*cols)))
    # Valid rows have a path; names are compared over both layouts.
    shared = F.col("path").isNotNull() & (name_uses("path", F.col("path").isNotNull(), "recording_id") > 1)
    status = both.withColumn("reason", F.coalesce("reason", F.when(shared, F.lit("duplicate_name")))).withColumn(
        "result", F.when(F.col("reason").isNull(), F.lit("success")).otherwise(F.lit("error")))
    staged = stage(with_text(status, g.texts.unionByName(f.texts)), f"{root}/_staged")
    done = write_documents_of(staged, root)
    return stage(done.select(F.col("recording_id").alias("file_id"), "layout", "result", "device", "path", "reason",
                             "minutes"), f"{root}/_manifest")
