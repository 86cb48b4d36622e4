"""Rollups, data-quality reports and per-device summaries.

Every report starts from the minute tables or from per-recording aggregates,
never from a window over a whole recording's raw samples: order-dependent
counts go through the blocked helpers of ``operators.sequence``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pulsefold.functions.identity import INVALID_PIN
from pulsefold.functions.numeric import nan_to_null
from pulsefold.operators import grouped as G
from pulsefold.operators.sequence import with_prev_max, with_prev_value, with_running_count
from pulsefold.plans.flat import FlatJob
from pulsefold.plans.grouped import GroupedJob
from pulsefold.session import use_utc
from pulsefold.sources.tables import (
    read_flat_samples,
    read_grouped_samples,
    read_recordings,
)

MINUTE = 60


def _epoch_min(c: str):
    return F.unix_seconds(F.col(c)) / F.lit(MINUTE)


def _grouped_with_pwid(job: GroupedJob) -> DataFrame:
    return job.minutes_with_pwid


# Rollups of the grouped minute table.

def hourly_rollup(spark: SparkSession, folder: str) -> DataFrame:
    m = GroupedJob.from_folder(spark, folder).minutes
    return m.groupBy("recording_id", F.date_trunc("hour", "minute").alias("hour")).agg(
        F.count(F.lit(1)).alias("minutes"),
        F.count("heart_rate").alias("hr_minutes"),
        F.avg("heart_rate").alias("mean_heart_rate"),
        F.sum("step_count").alias("total_steps"))


def device_daily_summary(spark: SparkSession, folder: str) -> DataFrame:
    m = _grouped_with_pwid(GroupedJob.from_folder(spark, folder))
    return m.groupBy("pwid", F.to_date("minute").alias("day")).agg(
        F.countDistinct("recording_id").alias("recordings"),
        F.count(F.lit(1)).alias("minutes"),
        F.count("heart_rate").alias("hr_minutes"),
        F.avg("heart_rate").alias("mean_heart_rate"),
        F.sum("step_count").alias("total_steps"))


def recording_coverage(spark: SparkSession, folder: str) -> DataFrame:
    m = GroupedJob.from_folder(spark, folder).minutes
    return m.groupBy("recording_id").agg(
        F.min("minute").alias("first_minute"),
        F.max("minute").alias("last_minute"),
        F.count(F.lit(1)).alias("spine_minutes"),
        F.count("heart_rate").alias("hr_minutes"),
        F.count(F.when(F.col("step_count") > 0, F.lit(1))).alias("step_minutes"),
        F.sum("step_count").alias("total_steps"),
    ).withColumn("hr_coverage", F.col("hr_minutes") / F.col("spine_minutes"))


def heart_rate_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Maximal runs of timeline minutes without heart rate.

    A null minute starts a run unless the minute before it is also null;
    runs are numbered by a running count of starts, computed in day blocks
    so that no task holds a whole recording.
    """
    job = GroupedJob.from_folder(spark, folder)
    gaps = job.minutes_keeping("has_hr_group").filter(
        F.col("has_hr_group") & F.col("heart_rate").isNull()).select(
        "recording_id", "minute", _epoch_min("minute").alias("m"))
    day = F.floor(F.col("m") / 1440)
    gaps = with_prev_max(gaps, ["recording_id"], "m", "m", "prev", block=day)
    gaps = gaps.withColumn("starts", F.col("prev").isNull() | (F.col("m") - F.col("prev") > 1))
    gaps = with_running_count(gaps, ["recording_id"], "m", "starts", "run", block=day)
    return gaps.groupBy("recording_id", "run").agg(
        F.min("minute").alias("gap_start"), F.max("minute").alias("gap_end"),
        F.count(F.lit(1)).alias("minutes")).drop("run")


def wear_sessions(spark: SparkSession, folder: str, max_gap_minutes: int = 5) -> DataFrame:
    """Sessions of accelerometer minutes split by gaps over ``max_gap_minutes``."""
    job = GroupedJob.from_folder(spark, folder)
    acc = job.aligned.filter(F.col("acc_n") > 0).select(
        "recording_id", "minute", _epoch_min("minute").alias("m"))
    acc = with_prev_max(acc, ["recording_id"], "m", "m", "prev", block=F.floor(F.col("m") / 1440))
    acc = acc.withColumn("starts", F.col("prev").isNull()
                         | (F.col("m") - F.col("prev") > F.lit(max_gap_minutes)))
    acc = with_running_count(acc, ["recording_id"], "m", "starts", "session",
                             block=F.floor(F.col("m") / 1440))
    s = acc.groupBy("recording_id", "session").agg(
        F.min("minute").alias("session_start"), F.max("minute").alias("session_end"),
        F.count(F.lit(1)).alias("acc_minutes"))
    return s.select(
        "recording_id", "session_start", "session_end",
        ((F.unix_seconds("session_end") - F.unix_seconds("session_start")) / MINUTE + 1)
        .cast("long").alias("minutes"), "acc_minutes")


def heart_rate_extremes(spark: SparkSession, folder: str) -> DataFrame:
    m = GroupedJob.from_folder(spark, folder).minutes.filter(F.col("heart_rate").isNotNull())
    secs = F.unix_seconds(F.col("minute"))
    agg = m.groupBy("recording_id").agg(
        F.max(F.struct(F.col("heart_rate"), (-secs).alias("s"))).alias("hi"),
        F.min(F.struct(F.col("heart_rate"), secs.alias("s"))).alias("lo"))
    return agg.select(
        "recording_id",
        F.col("hi.heart_rate").alias("max_heart_rate"),
        F.timestamp_seconds(-F.col("hi.s")).alias("max_minute"),
        F.col("lo.heart_rate").alias("min_heart_rate"),
        F.timestamp_seconds(F.col("lo.s")).alias("min_minute"))


def heart_rate_histogram(spark: SparkSession, folder: str) -> DataFrame:
    m = GroupedJob.from_folder(spark, folder).minutes.filter(F.col("heart_rate").isNotNull())
    return m.groupBy("heart_rate").agg(
        F.count(F.lit(1)).alias("n_minutes"),
        F.countDistinct("recording_id").alias("n_recordings"))


def top_devices_by_steps(spark: SparkSession, folder: str, k: int = 10,
                         spread: int = 64) -> DataFrame:
    """The ``k`` watches with most counted steps per day.

    Ranking runs first inside ``spread`` hash slices of each day and then
    over the few surviving candidates, so no task ever sorts all devices of a
    busy day.
    """
    m = _grouped_with_pwid(GroupedJob.from_folder(spark, folder)).filter(
        F.col("pwid") != F.lit(INVALID_PIN))
    totals = m.groupBy(F.to_date("minute").alias("day"), "pwid").agg(
        F.sum("step_count").alias("total_steps")).filter(F.col("total_steps").isNotNull())
    order = [F.col("total_steps").desc(), F.col("pwid").asc()]
    slice_ = F.pmod(F.xxhash64("pwid"), F.lit(spread))
    local = totals.withColumn("slice", slice_).withColumn(
        "r", F.row_number().over(Window.partitionBy("day", "slice").orderBy(*order))
    ).filter(F.col("r") <= k)
    ranked = local.withColumn(
        "day_rank", F.row_number().over(Window.partitionBy("day").orderBy(*order)))
    return ranked.filter(F.col("day_rank") <= k).select(
        "day", F.col("day_rank").cast("int"), "pwid", "total_steps")


# Rollups of the flat minute table.

def flat_hourly_rollup(spark: SparkSession, folder: str) -> DataFrame:
    m = FlatJob.from_folder(spark, folder).minutes
    return m.groupBy("recording_id", F.date_trunc("hour", "minute").alias("hour")).agg(
        F.count(F.lit(1)).alias("minutes"),
        F.count("heart_rate").alias("hr_minutes"),
        F.avg("heart_rate").alias("mean_heart_rate"),
        F.avg("x").alias("mean_x"), F.avg("y").alias("mean_y"), F.avg("z").alias("mean_z"),
        F.sum("step_count").alias("total_steps"))


def flat_device_daily_summary(spark: SparkSession, folder: str) -> DataFrame:
    m = FlatJob.from_folder(spark, folder).minutes_keeping("device_id")
    return m.groupBy("device_id", F.to_date("minute").alias("day")).agg(
        F.countDistinct("recording_id").alias("recordings"),
        F.count(F.lit(1)).alias("minutes"),
        F.count("heart_rate").alias("hr_minutes"),
        F.avg("heart_rate").alias("mean_heart_rate"),
        F.sum("step_count").alias("total_steps"))


def flat_minute_coverage(spark: SparkSession, folder: str) -> DataFrame:
    m = FlatJob.from_folder(spark, folder).minutes
    agg = m.groupBy("recording_id").agg(
        F.min("minute").alias("first_minute"), F.max("minute").alias("last_minute"),
        F.count(F.lit(1)).alias("observed_minutes"),
        F.count("heart_rate").alias("hr_minutes"),
        F.sum("step_count").alias("total_steps"))
    span = ((F.unix_seconds("last_minute") - F.unix_seconds("first_minute")) / MINUTE + 1).cast("long")
    return agg.select("recording_id", "first_minute", "last_minute", span.alias("span_minutes"),
                      "observed_minutes", "hr_minutes", "total_steps",
                      (F.col("observed_minutes") / span).alias("coverage"))


def flat_minute_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Runs of empty minutes between a flat recording's observed minutes."""
    m = FlatJob.from_folder(spark, folder).minutes.select(
        "recording_id", "minute", _epoch_min("minute").alias("m"))
    m = with_prev_max(m, ["recording_id"], "m", "m", "prev", block=F.floor(F.col("m") / 1440))
    gaps = m.filter(F.col("m") - F.col("prev") > 1)
    return gaps.select(
        "recording_id",
        F.timestamp_seconds((F.col("prev") + 1) * MINUTE).alias("gap_start"),
        F.timestamp_seconds((F.col("m") - 1) * MINUTE).alias("gap_end"),
        (F.col("m") - F.col("prev") - 1).cast("long").alias("minutes"))


# Sample-level quality reports.

def _counted(t):
    return t.isNotNull() & ~F.isnan(t)


def late_sync_report(spark: SparkSession, folder: str, late_after_s: int = 86400) -> DataFrame:
    """Samples that reached storage more than a day after they were measured."""
    use_utc(spark)

    def per_recording(df: DataFrame, tcol: str, layout: str) -> DataFrame:
        t = F.col(tcol)
        lag = F.when(_counted(t), F.unix_micros("synced_at") / F.lit(1e6) - t)
        return df.groupBy("recording_id").agg(
            F.count(lag).alias("n_samples"),
            F.count(F.when(lag > late_after_s, F.lit(1))).alias("n_late"),
            F.max(lag).alias("max_lag_seconds")).select(
            "recording_id", F.lit(layout).alias("layout"), "n_samples", "n_late",
            "max_lag_seconds")

    return (per_recording(read_grouped_samples(spark, folder), "t", "grouped")
            .unionByName(per_recording(read_flat_samples(spark, folder), "timestamps", "flat")))


def _series_quality(df: DataFrame, keys: list[str]) -> DataFrame:
    """Time defects of series ``keys`` with columns pos and time."""
    t = F.col("time")
    good = F.when(_counted(t), t)
    d = df.withColumn("good", good)
    d = with_prev_max(d, keys, "pos", "good", "prev_max")
    counts = d.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count(F.when(t.isNull(), F.lit(1))).alias("null_time"),
        F.count(F.when(F.isnan(t), F.lit(1))).alias("nan_time"),
        F.count(F.when(t < F.lit(946684800.0), F.lit(1))).alias("before_2000"),
        F.count(F.when(F.col("good") < F.col("prev_max"), F.lit(1))).alias("out_of_order"))
    # A time seen again at a larger pos: all rows of a time value but the first.
    repeats = (df.filter(_counted(t)).groupBy(*keys, "time").agg(F.count(F.lit(1)).alias("c"))
               .groupBy(*keys).agg(F.sum(F.col("c") - 1).alias("repeated_time")))
    return counts.join(repeats, keys, "left").withColumn(
        "repeated_time", F.coalesce(F.col("repeated_time"), F.lit(0)).cast("long"))


def sample_time_quality(spark: SparkSession, folder: str) -> DataFrame:
    g = read_grouped_samples(spark, folder).select(
        "recording_id", "sensor", "pos", F.col("t").alias("time"))
    f = read_flat_samples(spark, folder).select(
        "recording_id", F.lit("flat").alias("sensor"), "pos", F.col("timestamps").alias("time"))
    cols = ["recording_id", "sensor", "n_rows", "null_time", "nan_time", "before_2000",
            "repeated_time", "out_of_order"]
    return _series_quality(g.unionByName(f), ["recording_id", "sensor"]).select(*cols)


def step_counter_consistency(spark: SparkSession, folder: str) -> DataFrame:
    """Counted step events against the watch's cumulative step counter."""
    job = GroupedJob.from_folder(spark, folder, headers_only=True)
    s = job.samples.filter(F.col("sensor") == G.STEPS).select(
        "recording_id", "pos", F.col("t"), nan_to_null(F.col("value")).alias("v"))
    s = with_prev_value(s, ["recording_id"], "pos", "v", "prev_v")
    agg = s.groupBy("recording_id").agg(
        F.count(F.when(_counted(F.col("t")), F.lit(1))).alias("step_rows"),
        F.min("v").alias("counter_min"), F.max("v").alias("counter_max"),
        F.count(F.when(F.col("v") < F.col("prev_v"), F.lit(1))).alias("decreases"))
    repeats = (s.filter(_counted(F.col("t"))).groupBy("recording_id", "t")
               .agg(F.count(F.lit(1)).alias("c"))
               .groupBy("recording_id").agg(F.sum(F.col("c") - 1).alias("repeated_times")))
    out = (agg.filter(F.col("counter_min").isNotNull())
           .join(job.valid.select("recording_id"), "recording_id", "left_semi")
           .join(repeats, "recording_id", "left"))
    return out.select("recording_id", "step_rows", "counter_min", "counter_max", "decreases",
                      F.coalesce(F.col("repeated_times"), F.lit(0)).cast("long")
                      .alias("repeated_times"))


def orphan_samples(spark: SparkSession, folder: str) -> DataFrame:
    """Sample rows whose recording is unknown or of the other layout."""
    rec = read_recordings(spark, folder).select("recording_id", "layout")

    def check(df: DataFrame, table: str, layout: str) -> DataFrame:
        per = df.groupBy("recording_id").agg(F.count(F.lit(1)).alias("n_rows"))
        j = per.join(rec, "recording_id", "left")
        problem = (F.when(F.col("layout").isNull(), F.lit("missing"))
                   .when(F.col("layout") != F.lit(layout), F.lit("wrong_layout")))
        return j.select(F.lit(table).alias("sample_table"), "recording_id",
                        problem.alias("problem"), "n_rows").filter(F.col("problem").isNotNull())

    return (check(read_grouped_samples(spark, folder), "grouped_samples", "grouped")
            .unionByName(check(read_flat_samples(spark, folder), "flat_samples", "flat")))


# Dataset names the sample tables carry, with the sample column they come from.
GROUPED_DATASET_COLUMNS = {
    G.ACC_T: (G.ACC, "t"),
    G.HEART_T: (G.HEART, "t"),
    G.HEART_V: (G.HEART, "value"),
    G.STEPS_T: (G.STEPS, "t"),
    G.STEPS_V: (G.STEPS, "value"),
}
FLAT_DATASET_COLUMNS = ("timestamps", "HR", "Steps", "X", "Y", "Z")


def dataset_lengths(spark: SparkSession, folder: str) -> DataFrame:
    """Length of every listed, carried dataset of every decodable recording."""
    rec = read_recordings(spark, folder).filter(F.col("decode_error").isNull())
    g = read_grouped_samples(spark, folder).groupBy("recording_id").agg(*[
        F.count(F.when(F.col("sensor") == sensor, F.col(col))).alias(name)
        for name, (sensor, col) in GROUPED_DATASET_COLUMNS.items()])
    f = read_flat_samples(spark, folder).groupBy("recording_id").agg(
        *[F.count(c).alias(c) for c in FLAT_DATASET_COLUMNS])

    def long_form(df: DataFrame, names) -> DataFrame:
        pairs = F.array(*[F.struct(F.lit(n).alias("dataset"), F.col(f"`{n}`").alias("length"))
                          for n in names])
        return df.select("recording_id", F.inline(pairs))

    lengths = (long_form(g, GROUPED_DATASET_COLUMNS).withColumn("layout", F.lit("grouped"))
               .unionByName(long_form(f, FLAT_DATASET_COLUMNS).withColumn("layout", F.lit("flat"))))
    carried = {"grouped": list(GROUPED_DATASET_COLUMNS), "flat": list(FLAT_DATASET_COLUMNS)}
    listed = rec.select("recording_id", "layout", F.explode("datasets").alias("dataset")).filter(
        ((F.col("layout") == "grouped") & F.col("dataset").isin(*carried["grouped"]))
        | ((F.col("layout") == "flat") & F.col("dataset").isin(*carried["flat"])))
    return listed.join(lengths, ["recording_id", "layout", "dataset"], "left").select(
        "recording_id", "dataset", F.coalesce(F.col("length"), F.lit(0)).alias("length"))


# Uploads and re-uploads.

def latest_upload_per_path(spark: SparkSession, folder: str) -> DataFrame:
    rec = read_recordings(spark, folder)
    return rec.groupBy("path").agg(
        F.count(F.lit(1)).alias("n_uploads"),
        F.min("uploaded_at").alias("first_uploaded_at"),
        F.max("uploaded_at").alias("last_uploaded_at"),
        F.max_by("recording_id", F.struct("uploaded_at", "recording_id"))
        .alias("latest_recording_id"))


def reupload_minute_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Minute differences between each re-upload and the previous valid upload."""
    job = GroupedJob.from_folder(spark, folder)
    order = Window.partitionBy("path").orderBy("uploaded_at", "recording_id")
    pairs = job.valid.select(
        "path", "recording_id", F.lag("recording_id").over(order).alias("previous_id")
    ).filter(F.col("previous_id").isNotNull())
    mins = job.minutes
    new = mins.join(pairs.select("recording_id"), "recording_id", "left_semi")
    old = mins.join(pairs.select(F.col("previous_id").alias("recording_id"),
                                 F.col("recording_id").alias("successor")), "recording_id")
    old = old.select(F.col("successor").alias("recording_id"), "minute",
                     F.col("heart_rate").alias("old_hr"), F.col("step_count").alias("old_steps"))
    both = new.withColumn("in_new", F.lit(True)).join(
        old.withColumn("in_old", F.lit(True)), ["recording_id", "minute"], "full_outer")
    same = (F.col("heart_rate").eqNullSafe(F.col("old_hr"))
            & F.col("step_count").eqNullSafe(F.col("old_steps")))
    counts = both.groupBy("recording_id").agg(
        F.count(F.when(F.col("in_new") & F.col("in_old").isNull(), F.lit(1))).alias("added"),
        F.count(F.when(F.col("in_old") & F.col("in_new").isNull(), F.lit(1))).alias("removed"),
        F.count(F.when(F.col("in_new") & F.col("in_old") & ~same, F.lit(1))).alias("changed"),
        F.count(F.when(F.col("in_new") & F.col("in_old") & same, F.lit(1))).alias("same"))
    return pairs.join(counts, "recording_id", "left").select(
        "path", "recording_id", "previous_id",
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
          for c in ("added", "removed", "changed", "same")])


# Recordings of one watch that overlap or follow each other.

def _ranges(job: GroupedJob) -> DataFrame:
    """Minute range of each valid recording with a usable pwid."""
    return (job.valid.filter(F.col("pwid") != F.lit(INVALID_PIN))
            .select("recording_id", "pwid", "first_minute", "last_minute"))


def overlapping_recordings(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of one watch's recordings whose timelines share a minute.

    Two ranges overlap where the later one starts inside the earlier one.  The
    earlier range is cut into the hours it covers and the later one looked up
    by the hour of its start, so every pair meets once.
    """
    r = _ranges(GroupedJob.from_folder(spark, folder))
    hour = F.make_dt_interval(F.lit(0), F.lit(1))
    earlier = r.select("pwid", F.col("recording_id").alias("a"), F.col("first_minute").alias("a_first"),
                       F.col("last_minute").alias("a_last"),
                       F.explode(F.sequence(F.date_trunc("hour", "first_minute"),
                                            F.date_trunc("hour", "last_minute"), hour)).alias("hour"))
    later = r.select("pwid", F.col("recording_id").alias("b"), F.col("first_minute").alias("b_first"),
                     F.col("last_minute").alias("b_last"), F.date_trunc("hour", "first_minute").alias("hour"))
    pairs = earlier.join(later, ["pwid", "hour"]).filter(
        (F.struct("a_first", "a") < F.struct("b_first", "b")) & (F.col("b_first") <= F.col("a_last")))
    end = F.least("a_last", "b_last")
    return pairs.select(
        F.least("a", "b").alias("recording_a"), F.greatest("a", "b").alias("recording_b"), "pwid",
        ((F.unix_seconds(end) - F.unix_seconds("b_first")) / MINUTE + 1).cast("long").alias("overlap_minutes"))


def recording_chains(spark: SparkSession, folder: str, max_gap_minutes: int = 10) -> DataFrame:
    """Connected chains of one watch's overlapping or nearly adjacent recordings.

    Two ranges link when each starts no later than ``max_gap_minutes`` after
    the other ends, so chains are the merged intervals of the ranges extended
    by the gap: sorted by start, a chain begins where the start exceeds the
    greatest earlier end plus the gap.
    """
    job = GroupedJob.from_folder(spark, folder)
    r = _ranges(job).select("*", F.unix_seconds("first_minute").alias("f"),
                            F.unix_seconds("last_minute").alias("l"))
    day = F.floor(F.col("f") / F.lit(86400))
    order = ["f", "recording_id"]  # recordings that start together keep one order
    r = with_prev_max(r, ["pwid"], order, "l", "prev_end", block=day)
    r = r.withColumn("starts", F.col("prev_end").isNull()
                     | (F.col("f") > F.col("prev_end") + F.lit(max_gap_minutes * MINUTE)))
    r = with_running_count(r, ["pwid"], order, "starts", "chain", block=day)
    chains = r.groupBy("pwid", "chain").agg(
        F.min("recording_id").alias("chain_id"),
        F.min("first_minute").alias("chain_start"),
        F.max("last_minute").alias("chain_end"),
        F.count(F.lit(1)).alias("chain_size"))
    return r.join(chains, ["pwid", "chain"]).select(
        "recording_id", "pwid", "chain_id", "chain_start", "chain_end", "chain_size")

