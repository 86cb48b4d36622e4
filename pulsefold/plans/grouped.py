"""The grouped job: dense per-minute heart rate and step count.

``GroupedJob`` builds each intermediate DataFrame once, so a query that uses
several of them (documents and manifest, say) shares one plan and Spark
reuses the sample aggregation's shuffle instead of repeating it.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsefold.functions.identity import resolve_pin
from pulsefold.functions.paths import grouped_output_path, path_identity
from pulsefold.functions.time import (
    epoch_to_timestamp,
    hour_label,
    hour_stamp,
    iso_minute,
    minute_of,
)
from pulsefold.operators import documents as docs
from pulsefold.operators import grouped as G
from pulsefold.session import materialize, use_utc
from pulsefold.sources.tables import read_grouped_samples, read_recordings


class GroupedJob:
    """Grouped pipeline over a header table and a long sample table."""

    def __init__(self, recordings: DataFrame, samples: DataFrame,
                 out_dir: str = "out", max_span_days: int = G.MAX_SPAN_DAYS,
                 out_path: Column | None = None, headers_only: bool = False):
        self.recordings = recordings
        self.samples = samples
        # Where a recording's document goes, from the columns of ``validation``.
        self.out_path = out_path if out_path is not None else grouped_output_path(
            out_dir, F.col("pwid"), F.col("first_minute"), F.col("path"))
        self.max_span_days = max_span_days
        # Only validation is asked for: no minutes are grouped or stored.
        self.headers_only = headers_only

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str, **kw) -> "GroupedJob":
        use_utc(spark)
        return cls(read_recordings(spark, folder), read_grouped_samples(spark, folder), **kw)

    @cached_property
    def inputs(self) -> DataFrame:
        return G.grouped_inputs(self.recordings)

    @cached_property
    def stats(self) -> DataFrame:
        """Minute statistics, materialised: validation and timeline both read them."""
        return materialize(G.minute_stats(self.samples))

    @cached_property
    def rec_stats(self) -> DataFrame:
        return G.sample_totals(self.samples) if self.headers_only else G.recording_stats(self.stats)

    @cached_property
    def validation(self) -> DataFrame:
        v = G.validate(self.inputs, self.rec_stats, self.max_span_days)
        return v.withColumn("pwid", resolve_pin(F.col("attr_kind"), F.col("attr_text")))

    @cached_property
    def valid(self) -> DataFrame:
        return self.validation.filter(F.col("valid"))

    @cached_property
    def aligned(self) -> DataFrame:
        """The gap-free timeline of valid recordings with raw minute statistics."""
        carry = ("pwid", "path", "uploaded_at", "first_minute")
        return G.aligned(G.spine(self.valid, carry), self.stats)

    @cached_property
    def minutes(self) -> DataFrame:
        """recording_id, minute, heart_rate, step_count."""
        return G.dense_minutes(self.aligned)

    @cached_property
    def minutes_with_pwid(self) -> DataFrame:
        """The minute table with each recording's pwid, for per-device views."""
        return G.dense_minutes(self.aligned, keep=("pwid",))

    def minutes_keeping(self, *cols: str) -> DataFrame:
        """The minute table plus per-recording columns of the timeline
        (pwid, path, uploaded_at, first_minute, has_hr_group, has_step_group)."""
        return G.dense_minutes(self.aligned, keep=cols)

    @cached_property
    def observed(self) -> DataFrame:
        """Minute statistics of valid recordings, unclipped, observed minutes only."""
        return (self.stats.filter(F.col("n_timed") > 0)
                .join(self.valid.select("recording_id"), "recording_id", "left_semi"))

    @cached_property
    def documents(self) -> DataFrame:
        return docs.grouped_documents_from_minutes(self.minutes_with_pwid)

    @cached_property
    def manifest(self) -> DataFrame:
        """One status row per input; see ``grouped_manifest``."""
        return build_grouped_manifest(self.validation, self.out_path)

    @cached_property
    def texts(self) -> DataFrame:
        """Each valid recording's document as JSON text, with its number of minutes."""
        recs = F.sort_array(F.collect_list(F.struct("minute", "heart_rate", "step_count")))
        return (self.minutes_with_pwid.groupBy("recording_id", "pwid").agg(recs.alias("recs"))
                .select("recording_id", F.size("recs").cast("long").alias("minutes"),
                        docs.grouped_document_text(F.col("pwid"), F.col("recs")).alias("text")))

    def export_rows(self, run_day: bool = False, flag_duplicates: bool = True) -> DataFrame:
        """Manifest rows, and the document text of each success.

        Names are compared before the documents are joined, so only ids and
        paths are shuffled for that.
        """
        src = self.validation.withColumn("run_day", F.to_date("uploaded_at")) if run_day else self.validation
        m = build_grouped_manifest(src, self.out_path, "run_day" if run_day else None, flag_duplicates)
        return docs.with_text(m, self.texts)


def build_grouped_manifest(validation: DataFrame, out_path: Column,
                           run_key: str | None = None,
                           flag_duplicates: bool = True) -> DataFrame:
    """Success with id, hour label and path, or error with its reason.

    A pwid holding '/' would write outside the folder ('bad_pin'); a path that
    several valid inputs would write is 'duplicate_name' for all of them, so
    no silent overwrite happens.  ``run_key`` limits that comparison to rows
    of one run.
    """
    run = [run_key] if run_key else []
    v = validation.select(
        "recording_id", "pwid", "valid", "reason", *run,
        F.when(F.col("valid"), hour_label(F.col("first_minute"))).alias("timestamp"),
        F.when(F.col("valid"), out_path).alias("out_path"))
    reason = (F.when(~F.col("valid"), F.col("reason"))
              .when(F.col("pwid").contains("/"), F.lit("bad_pin")))
    if flag_duplicates:
        uses = docs.name_uses("out_path", F.col("valid"), "recording_id", *run)
        reason = reason.when(uses > 1, F.lit("duplicate_name"))
    return v.withColumn("reason", reason).select(
        "recording_id",
        F.when(F.col("reason").isNull(), F.lit("success")).otherwise(F.lit("error")).alias("result"),
        "pwid", "timestamp", F.col("out_path").alias("path"), "reason", *run)


# Queries over a folder holding the decoded tables.  Each takes the session
# and the folder and returns the result DataFrame.

def downsample_grouped(spark: SparkSession, folder: str) -> DataFrame:
    """Dense per-minute heart rate and step count of every valid recording."""
    return GroupedJob.from_folder(spark, folder).minutes


def validate_grouped(spark: SparkSession, folder: str) -> DataFrame:
    """Each grouped input with the first rule it fails (null when valid)."""
    return GroupedJob.from_folder(spark, folder, headers_only=True).validation.select(
        "recording_id", "valid", "reason")


def resolve_pin_ids(spark: SparkSession, folder: str) -> DataFrame:
    """The pwid of every grouped header, whatever its path or validity."""
    use_utc(spark)
    rec = read_recordings(spark, folder).filter(F.col("layout") == "grouped")
    return rec.select("recording_id",
                      resolve_pin(F.col("attr_kind"), F.col("attr_text")).alias("pwid"))


def minute_spine(spark: SparkSession, folder: str) -> DataFrame:
    """Gap-free minute timeline of each valid recording, with accelerometer flag."""
    job = GroupedJob.from_folder(spark, folder)
    return job.aligned.select(
        "recording_id", "minute",
        F.coalesce(F.col("acc_n") > 0, F.lit(False)).alias("has_acc"))


def minute_heart_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Unrounded heart-rate mean per observed minute, before alignment."""
    job = GroupedJob.from_folder(spark, folder)
    return job.observed.filter(F.col("hr_n") > 0).select(
        "recording_id", "minute",
        (F.col("hr_sum") / F.col("hr_n")).alias("heart_rate_mean"),
        F.col("hr_n").alias("n_samples"))


def minute_step_count(spark: SparkSession, folder: str) -> DataFrame:
    """Step rows per observed minute, before alignment."""
    job = GroupedJob.from_folder(spark, folder)
    return job.observed.filter(F.col("step_n") > 0).select(
        "recording_id", "minute", F.col("step_n").alias("step_rows"))


def align_heart_rate(spark: SparkSession, folder: str) -> DataFrame:
    return downsample_grouped(spark, folder).select("recording_id", "minute", "heart_rate")


def align_steps(spark: SparkSession, folder: str) -> DataFrame:
    return downsample_grouped(spark, folder).select("recording_id", "minute", "step_count")


def sample_minute_buckets(spark: SparkSession, folder: str) -> DataFrame:
    """Every grouped sample's time as a UTC timestamp and its minute bucket."""
    use_utc(spark)
    s = read_grouped_samples(spark, folder)
    return s.select("recording_id", "sensor", "pos",
                    epoch_to_timestamp(F.col("t")).alias("sample_time"),
                    minute_of(F.col("t")).alias("minute"))


def time_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Record text, hour label and file-name stamp of each first minute."""
    job = GroupedJob.from_folder(spark, folder, headers_only=True)
    first = F.col("first_minute")
    return job.valid.select(
        "recording_id", "first_minute",
        iso_minute(first).alias("first_text"),
        hour_label(first).alias("hour_label"),
        hour_stamp(first).alias("hour_stamp"))


def grouped_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """One status row per grouped input, written to folder 'out'."""
    return GroupedJob.from_folder(spark, folder, headers_only=True).manifest


def grouped_documents(spark: SparkSession, folder: str) -> DataFrame:
    """One nested per-minute document per valid grouped recording."""
    return GroupedJob.from_folder(spark, folder).documents


# Fixed clock used by the short-path fallback of ``path_identities`` so that
# results are reproducible; jobs pass their own run time.
PATH_IDENTITY_RUN_TS = "2024-01-02 03:04:05"


def path_identities(spark: SparkSession, folder: str,
                    run_ts: str = PATH_IDENTITY_RUN_TS) -> DataFrame:
    """Participant id and document name from each grouped storage path."""
    use_utc(spark)
    rec = read_recordings(spark, folder).filter(F.col("layout") == "grouped")
    ident = path_identity(F.col("path"), F.to_timestamp(F.lit(run_ts)))
    return rec.select("recording_id", ident.alias("ident")).select(
        "recording_id", F.col("ident.id").alias("id"), F.col("ident.name").alias("name"))
