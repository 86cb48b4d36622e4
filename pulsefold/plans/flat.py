"""The flat job: sparse per-minute heart rate, acceleration and steps."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsefold.functions.identity import resolve_device_id
from pulsefold.functions.paths import flat_output_path
from pulsefold.operators import documents as docs
from pulsefold.operators import flat as FL
from pulsefold.session import materialize, use_utc
from pulsefold.sources.tables import read_flat_samples, read_recordings


class FlatJob:
    """Flat pipeline over a header table and a wide sample table."""

    def __init__(self, recordings: DataFrame, samples: DataFrame, out_dir: str = "out",
                 out_path: Column | None = None, headers_only: bool = False):
        self.recordings = recordings
        self.samples = samples
        self.out_path = out_path if out_path is not None else flat_output_path(out_dir, F.col("path"))
        # Only validation is asked for: no minutes are grouped or stored.
        self.headers_only = headers_only

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str, **kw) -> "FlatJob":
        use_utc(spark)
        return cls(read_recordings(spark, folder), read_flat_samples(spark, folder), **kw)

    @cached_property
    def inputs(self) -> DataFrame:
        return FL.flat_inputs(self.recordings)

    @cached_property
    def stats(self) -> DataFrame:
        """Minute statistics, materialised: validation and minutes both read them."""
        return materialize(FL.minute_stats(self.samples))

    @cached_property
    def rec_stats(self) -> DataFrame:
        return FL.sample_totals(self.samples) if self.headers_only else FL.recording_stats(self.stats)

    @cached_property
    def validation(self) -> DataFrame:
        v = FL.validate(self.inputs, self.rec_stats)
        return v.withColumn("device_id", resolve_device_id(F.col("attr_text")))

    @cached_property
    def valid(self) -> DataFrame:
        return self.validation.filter(F.col("valid"))

    @cached_property
    def rollup(self) -> DataFrame:
        return FL.rollup(self.stats, self.valid)

    @cached_property
    def minutes(self) -> DataFrame:
        """recording_id, minute, heart_rate, x, y, z, step_count."""
        return FL.sparse_minutes(self.rollup)

    def minutes_keeping(self, *cols: str) -> DataFrame:
        """The minute table plus per-recording columns (device_id, path, uploaded_at)."""
        return FL.sparse_minutes(FL.rollup(self.stats, self.valid, keep=cols), keep=cols)

    @cached_property
    def manifest(self) -> DataFrame:
        return build_flat_manifest(self.validation, self.out_path)

    @cached_property
    def per_recording(self) -> DataFrame:
        """Every input with its validation and its sorted minute records."""
        recs = self.minutes.groupBy("recording_id").agg(F.sort_array(F.collect_list(
            F.struct("minute", "heart_rate", "x", "y", "z", "step_count"))).alias("recs"))
        empty = F.array().cast("array<struct<minute:timestamp,heart_rate:bigint,x:double,"
                               "y:double,z:double,step_count:bigint>>")
        return self.validation.join(recs, "recording_id", "left").withColumn(
            "recs", F.when(F.col("valid"), F.coalesce(F.col("recs"), empty)))

    @cached_property
    def documents(self) -> DataFrame:
        """One document per valid recording; no counted samples gives no records."""
        return self.per_recording.filter(F.col("valid")).select(
            "recording_id", F.col("device_id").alias("deviceid"),
            F.lit(docs.DEVICE_LABEL).alias("device"),
            docs.metadata(docs.FLAT_ACC_UNIT).alias("metadata"),
            docs.flat_records(F.col("recs")).alias("data"))

    @cached_property
    def texts(self) -> DataFrame:
        """Each valid recording's document as JSON text, with its number of minutes."""
        return self.per_recording.filter(F.col("valid")).select(
            "recording_id", F.size("recs").cast("long").alias("minutes"),
            docs.flat_document_text(F.col("device_id"), F.col("recs")).alias("text"))

    def export_rows(self, run_day: bool = False, flag_duplicates: bool = True) -> DataFrame:
        """Manifest rows, and the document text of each success."""
        src = self.validation.withColumn("run_day", F.to_date("uploaded_at")) if run_day else self.validation
        m = build_flat_manifest(src, self.out_path, "run_day" if run_day else None, flag_duplicates)
        return docs.with_text(m, self.texts)


def build_flat_manifest(validation: DataFrame, out_path: Column,
                        run_key: str | None = None,
                        flag_duplicates: bool = True) -> DataFrame:
    """Success with device and output path, or error with its reason."""
    run = [run_key] if run_key else []
    v = validation.select(
        "recording_id", "device_id", "valid", "reason", F.col("path").alias("input_path"), *run,
        F.when(F.col("valid"), out_path).alias("out_path"))
    reason = F.when(~F.col("valid"), F.col("reason"))
    if flag_duplicates:
        uses = docs.name_uses("out_path", F.col("valid"), "recording_id", *run)
        reason = reason.when(uses > 1, F.lit("duplicate_name"))
    return v.withColumn("reason", reason).select(
        "recording_id",
        F.when(F.col("reason").isNull(), F.lit("success")).otherwise(F.lit("error")).alias("result"),
        "device_id", "input_path", F.col("out_path").alias("path"), "reason", *run)


def downsample_flat(spark: SparkSession, folder: str) -> DataFrame:
    """Sparse per-minute heart rate, acceleration and steps of valid recordings."""
    return FlatJob.from_folder(spark, folder).minutes


def validate_flat(spark: SparkSession, folder: str) -> DataFrame:
    return FlatJob.from_folder(spark, folder, headers_only=True).validation.select(
        "recording_id", "valid", "reason")


def resolve_device_ids(spark: SparkSession, folder: str) -> DataFrame:
    use_utc(spark)
    rec = read_recordings(spark, folder).filter(F.col("layout") == "flat")
    return rec.select("recording_id", resolve_device_id(F.col("attr_text")).alias("device_id"))


def minute_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Unrounded minute means and raw step sum of valid flat recordings."""
    return FlatJob.from_folder(spark, folder).rollup


def zip_flat_samples(spark: SparkSession, folder: str) -> DataFrame:
    """Clean sample rows of valid flat recordings under the documents' names."""
    job = FlatJob.from_folder(spark, folder, headers_only=True)
    return FL.zip_samples(job.samples.join(
        job.valid.select("recording_id"), "recording_id", "left_semi"))


def flat_manifest(spark: SparkSession, folder: str) -> DataFrame:
    return FlatJob.from_folder(spark, folder, headers_only=True).manifest


def flat_documents(spark: SparkSession, folder: str) -> DataFrame:
    return FlatJob.from_folder(spark, folder).documents
