"""Queries that span both layouts or the landing listing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsefold.functions.paths import flat_accepts, grouped_accepts
from pulsefold.functions.time import iso_minute
from pulsefold.operators.documents import document_json as to_json_text
from pulsefold.plans.flat import FlatJob
from pulsefold.plans.grouped import GroupedJob
from pulsefold.session import fresh_dir, use_utc
from pulsefold.sources.tables import (
    read_flat_samples,
    read_grouped_samples,
    read_landing_files,
    read_recordings,
)


def both_jobs(spark: SparkSession, folder: str, out_dir: str = "out", headers_only: bool = False):
    use_utc(spark)
    rec = read_recordings(spark, folder)
    return (GroupedJob(rec, read_grouped_samples(spark, folder), out_dir=out_dir, headers_only=headers_only),
            FlatJob(rec, read_flat_samples(spark, folder), out_dir=out_dir, headers_only=headers_only))


def distinct_listing(landing: DataFrame) -> DataFrame:
    """One row per listed object; the lister may return an object twice."""
    return landing.dropDuplicates(["file_id"])


def filter_inputs(spark: SparkSession, folder: str) -> DataFrame:
    """Which listed objects each job accepts, by file name alone."""
    files = distinct_listing(read_landing_files(spark, folder))
    return files.select("file_id", "path",
                        grouped_accepts(F.col("path")).alias("grouped_accepted"),
                        flat_accepts(F.col("path")).alias("flat_accepted"))


def output_paths(spark: SparkSession, folder: str) -> DataFrame:
    """Document path of every valid recording of either layout."""
    g, f = both_jobs(spark, folder, headers_only=True)
    gm = g.manifest.filter(F.col("reason").isNull() | F.col("reason").isin("bad_pin", "duplicate_name"))
    fm = f.manifest.filter(F.col("reason").isNull() | (F.col("reason") == "duplicate_name"))
    return (gm.select("recording_id", F.lit("grouped").alias("layout"), "path")
            .unionByName(fm.select("recording_id", F.lit("flat").alias("layout"), "path")))


def duplicate_output_names(spark: SparkSession, folder: str) -> DataFrame:
    """Output paths that two or more valid recordings would write."""
    paths = output_paths(spark, folder)
    return (paths.groupBy("path", "layout")
            .agg(F.count(F.lit(1)).alias("n_recordings"),
                 F.sort_array(F.collect_list("recording_id")).alias("recording_ids"))
            .filter(F.col("n_recordings") >= 2)
            .select("path", "layout", "n_recordings", "recording_ids"))


def document_json(spark: SparkSession, folder: str) -> DataFrame:
    """JSON text of every valid recording's document, nulls written out."""
    g, f = both_jobs(spark, folder)
    gj = g.documents.select(
        "recording_id", F.lit("grouped").alias("layout"),
        to_json_text(F.struct("pwid", "device", "metadata", "data")).alias("json"))
    fj = f.documents.select(
        "recording_id", F.lit("flat").alias("layout"),
        to_json_text(F.struct("deviceid", "device", "metadata", "data")).alias("json"))
    return gj.unionByName(fj)


def minute_records(spark: SparkSession, folder: str) -> DataFrame:
    """Minute rows of both layouts in one table with the documents' timestamp."""
    g, f = both_jobs(spark, folder)
    gm = g.minutes_keeping("pwid").withColumnRenamed("pwid", "device").select(
        "recording_id", F.lit("grouped").alias("layout"), "device",
        iso_minute(F.col("minute")).alias("timestamp"), "heart_rate", "step_count",
        F.lit(None).cast("double").alias("x"), F.lit(None).cast("double").alias("y"),
        F.lit(None).cast("double").alias("z"))
    fm = f.minutes_keeping("device_id").withColumnRenamed("device_id", "device").select(
        "recording_id", F.lit("flat").alias("layout"), "device",
        iso_minute(F.col("minute")).alias("timestamp"), "heart_rate", "step_count",
        "x", "y", "z")
    return gm.unionByName(fm)


def device_minutes(spark: SparkSession, folder: str) -> DataFrame:
    """Minute rows of both layouts keyed by device text and UTC day."""
    return device_minutes_of(*both_jobs(spark, folder))


def device_minutes_of(g: GroupedJob, f: FlatJob) -> DataFrame:
    gm = g.minutes_keeping("pwid").withColumnRenamed("pwid", "device").select(
        "device", F.to_date("minute").alias("day"), F.lit("grouped").alias("layout"),
        "recording_id", "minute", "heart_rate", "step_count")
    fm = f.minutes_keeping("device_id").withColumnRenamed("device_id", "device").select(
        "device", F.to_date("minute").alias("day"), F.lit("flat").alias("layout"),
        "recording_id", "minute", "heart_rate", "step_count")
    return gm.unionByName(fm)


def daily_heart_rate_all_layouts(spark: SparkSession, folder: str) -> DataFrame:
    m = device_minutes(spark, folder)
    hr = F.col("heart_rate")
    return m.groupBy("device", "day").agg(
        F.count(F.when(F.col("layout") == "grouped", hr)).alias("grouped_hr_minutes"),
        F.count(F.when(F.col("layout") == "flat", hr)).alias("flat_hr_minutes"),
        F.avg(hr).alias("mean_heart_rate"),
        F.max(hr).alias("max_heart_rate"))


def daily_steps_all_layouts(spark: SparkSession, folder: str) -> DataFrame:
    return daily_steps_from_minutes(*both_jobs(spark, folder))


def daily_steps_from_minutes(g_job: GroupedJob, f_job: FlatJob) -> DataFrame:
    """Daily step totals per device text from both layouts' minute tables."""
    return daily_steps_of(device_minutes_of(g_job, f_job))


def daily_steps_of(m: DataFrame) -> DataFrame:
    """Daily step totals per device from rows of minutes or of days."""
    steps = F.col("step_count")
    g = F.sum(F.when(F.col("layout") == "grouped", steps))
    f = F.sum(F.when(F.col("layout") == "flat", steps))
    return m.groupBy("device", "day").agg(
        g.alias("grouped_steps"), f.alias("flat_steps")).withColumn(
        "total_steps", F.coalesce(F.col("grouped_steps"), F.lit(0))
        + F.coalesce(F.col("flat_steps"), F.lit(0)))


def manifests(spark: SparkSession, folder: str, out_dir: str = "out") -> DataFrame:
    """Both manifests in one shape, with the header facts of each input."""
    g, f = both_jobs(spark, folder, out_dir, headers_only=True)
    gm = g.manifest.select("recording_id", F.lit("grouped").alias("layout"), "result",
                           F.col("pwid").alias("device"), "path", "reason")
    fm = f.manifest.select("recording_id", F.lit("flat").alias("layout"), "result",
                           "device_id", "path", "reason").withColumnRenamed("device_id", "device")
    return gm.unionByName(fm)


def manifest_summary(spark: SparkSession, folder: str) -> DataFrame:
    return (manifests(spark, folder).groupBy("layout", "result", "reason")
            .agg(F.count(F.lit(1)).alias("n")))


def quarantine_rejected(spark: SparkSession, folder: str, table: str | None = None) -> DataFrame:
    """Writes rejected inputs of either layout, with their storage facts, to ``table``."""
    table = table or fresh_dir(spark, "quarantine")
    rec = read_recordings(spark, folder)
    bad = manifests(spark, folder).filter(F.col("result") == "error")
    (bad.select("recording_id", "layout", "reason")
     .join(rec.select("recording_id", "path", "size_bytes", "uploaded_at", "decode_error"), "recording_id")
     .write.mode("overwrite").parquet(table))
    return spark.read.parquet(table)


def recordings_per_device(spark: SparkSession, folder: str) -> DataFrame:
    rec = read_recordings(spark, folder)
    m = manifests(spark, folder).join(rec.select("recording_id", "uploaded_at"), "recording_id")
    return m.groupBy("layout", "device").agg(
        F.count(F.lit(1)).alias("n_recordings"),
        F.count(F.when(F.col("result") == "success", F.lit(1))).alias("n_success"),
        F.min("uploaded_at").alias("first_uploaded_at"),
        F.max("uploaded_at").alias("last_uploaded_at"))


def export_routes(landing: DataFrame, recordings: DataFrame) -> DataFrame:
    """Route each distinct listed object to the job whose name rule takes it."""
    files = distinct_listing(landing).select("file_id", "path")
    rec = recordings.select(F.col("recording_id").alias("file_id"), "layout")
    j = files.join(rec, "file_id", "left")
    accepted = (((F.col("layout") == "grouped") & grouped_accepts(F.col("path")))
                | ((F.col("layout") == "flat") & flat_accepts(F.col("path"))))
    return j.select("file_id", "path",
                    F.when(accepted, F.col("layout")).otherwise(F.lit("skipped")).alias("route"))
