"""Operators of the grouped layout, where every sensor keeps its own clock.

The plan aggregates raw samples once on ``(recording_id, minute)``.  That
shuffle is balanced even when one recording holds a large share of all rows,
and partial aggregation shrinks high-rate samples to one row per minute
before anything crosses the network.  Per-recording totals come from a
second, partially aggregated groupBy over those minute rows; the timeline is
generated from the totals and joined back on (recording_id, minute).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulsefold.functions.numeric import nan_to_null, round_to_long
from pulsefold.functions.paths import grouped_accepts
from pulsefold.functions.time import minute_of

# Sensor group names and the dataset paths the grouped job needs, as they
# appear in the decoded headers.
ACC = "Accelerometer"
HEART = "Heart_rate"
STEPS = "Step_count"
ACC_T = "Accelerometer/Ch_0/Data/t"
HEART_T = "Heart_rate/Ch_0/Data/t"
HEART_V = "Heart_rate/Ch_0/Data/heart_rate"
STEPS_T = "Step_count/Ch_0/Data/t"
STEPS_V = "Step_count/Ch_0/Data/steps"

# A recording whose accelerometer spans more than this many days would
# explode into an unreasonably long timeline (one stray t = 0 in a 2024 file
# means 28 million minutes); it is rejected as 'span_too_long'.
MAX_SPAN_DAYS = 366


def has(arr: Column, name: str) -> Column:
    """Array membership that treats a missing array as not containing it."""
    return F.coalesce(F.array_contains(arr, F.lit(name)), F.lit(False))


def grouped_inputs(recordings: DataFrame) -> DataFrame:
    """Recordings the grouped job takes: layout 'grouped' and an accepted name."""
    return recordings.filter((F.col("layout") == "grouped") & grouped_accepts(F.col("path")))


def sample_minutes(samples: DataFrame) -> DataFrame:
    """Adds ``minute``: t floored to the UTC minute, null for a NaN/null t."""
    return samples.withColumn("minute", minute_of(F.col("t")))


# Group key of the samples without a usable time.  A non-null key keeps the
# join on (recording_id, minute) free of inferred null filters.  A distant time may
# fall into the same minute, so counts test the time itself.
def no_minute() -> Column:
    return F.lit("0001-01-01 00:00:00").cast("timestamp")


def minute_stats(samples: DataFrame) -> DataFrame:
    """One row per (recording_id, minute) of raw samples, all sensors at once.

    Rows with an unusable time land in the ``no_minute()`` group (n_timed = 0),
    so that the same pass also yields the array lengths the validation needs.

    acc_n     accelerometer samples in the minute
    hr_sum    sum of non-NaN heart rates, hr_n their number
    step_n    step rows in the minute (each row is one step)
    hr_t_len  heart-rate rows with a non-null t (NaN counts)
    hr_v_len  heart-rate rows with a non-null value (NaN counts)
    n_timed   rows with a usable time
    """
    s = sample_minutes(samples.select("recording_id", "sensor", "t", "value"))
    sensor, value, timed = F.col("sensor"), F.col("value"), F.col("minute").isNotNull()
    is_hr = sensor == F.lit(HEART)
    hr_value = F.when(is_hr & timed, nan_to_null(value))
    return s.groupBy("recording_id", F.coalesce(F.col("minute"), no_minute()).alias("minute")).agg(
        F.count(F.when((sensor == F.lit(ACC)) & timed, F.lit(1))).alias("acc_n"),
        F.sum(hr_value).alias("hr_sum"),
        F.count(hr_value).alias("hr_n"),
        F.count(F.when((sensor == F.lit(STEPS)) & timed, F.lit(1))).alias("step_n"),
        F.count(F.when(is_hr, F.col("t"))).alias("hr_t_len"),
        F.count(F.when(is_hr, value)).alias("hr_v_len"),
        F.count(F.col("minute")).alias("n_timed"),
    )


def recording_stats(stats: DataFrame) -> DataFrame:
    """Per recording: heart-rate array lengths and accelerometer minute bounds."""
    acc_minute = F.when(F.col("acc_n") > 0, F.col("minute"))
    return stats.groupBy("recording_id").agg(
        F.sum("hr_t_len").alias("hr_t_len"),
        F.sum("hr_v_len").alias("hr_v_len"),
        F.min(acc_minute).alias("first_minute"),
        F.max(acc_minute).alias("last_minute"),
    )


def sample_totals(samples: DataFrame) -> DataFrame:
    """The same totals straight from the samples, where no minutes are needed.

    Each task hands on one row per recording it saw, so little is shuffled.
    """
    sensor, minute = F.col("sensor"), minute_of(F.col("t"))
    is_hr, acc_minute = sensor == F.lit(HEART), F.when(sensor == F.lit(ACC), minute)
    return samples.groupBy("recording_id").agg(
        F.count(F.when(is_hr, F.col("t"))).alias("hr_t_len"),
        F.count(F.when(is_hr, F.col("value"))).alias("hr_v_len"),
        F.min(acc_minute).alias("first_minute"),
        F.max(acc_minute).alias("last_minute"),
    )


def reject_reason(max_span_days: int = MAX_SPAN_DAYS) -> Column:
    """The first rule a grouped recording fails, or null.

    Expects the header columns joined with the recording's totals.
    """
    groups, datasets = F.col("groups"), F.col("datasets")
    has_hr = has(groups, HEART)
    span = F.unix_seconds(F.col("last_minute")) - F.unix_seconds(F.col("first_minute"))
    return (
        F.when(F.col("decode_error").isNotNull(), F.lit("decode_error"))
        .when(~has(datasets, ACC_T), F.lit("missing_acc"))
        .when(has_hr & (~has(datasets, HEART_T) | ~has(datasets, HEART_V)),
              F.lit("incomplete_hr"))
        .when(has_hr & (F.coalesce(F.col("hr_t_len"), F.lit(0))
                        != F.coalesce(F.col("hr_v_len"), F.lit(0))),
              F.lit("length_mismatch"))
        .when(has(groups, STEPS) & ~has(datasets, STEPS_T), F.lit("incomplete_steps"))
        .when(F.col("first_minute").isNull(), F.lit("empty_acc"))
        .when(span > F.lit(max_span_days * 86400), F.lit("span_too_long"))
    )


def validate(inputs: DataFrame, rec_stats: DataFrame,
             max_span_days: int = MAX_SPAN_DAYS) -> DataFrame:
    """Every input header with ``reason`` (null when valid) and its stats."""
    return (inputs.join(rec_stats, "recording_id", "left")
            .withColumn("reason", reject_reason(max_span_days))
            .withColumn("valid", F.col("reason").isNull()))


def spine(valid: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Every minute from first to last accelerometer minute, both included.

    ``valid`` holds one row per valid recording with its bounds; ``carry``
    names per-recording columns to keep on every minute.  A timeline has at
    most 527,041 minutes (366 days), generated in the task of its recording
    and then spread by the join on (recording_id, minute).
    """
    one = F.make_dt_interval(F.lit(0), F.lit(0), F.lit(1))
    return valid.select(
        "recording_id", *carry,
        has(F.col("groups"), HEART).alias("has_hr_group"),
        has(F.col("groups"), STEPS).alias("has_step_group"),
        F.explode(F.sequence("first_minute", "last_minute", one)).alias("minute"),
    )


def aligned(spine_df: DataFrame, stats: DataFrame) -> DataFrame:
    """The timeline left-joined once with the minute statistics.

    Minutes outside the timeline are dropped; gaps keep null statistics.
    The statistics' minute key is never null, so no filter is pushed into
    their aggregation.
    """
    observed = stats.select("recording_id", "minute", "acc_n", "hr_sum", "hr_n", "step_n")
    return spine_df.join(observed, ["recording_id", "minute"], "left")


def dense_minutes(aligned_df: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Rounded heart rate and step count on the timeline.

    heart_rate is null without a heart-rate group or without samples;
    step_count is null without a step group and 0 for an empty minute.
    """
    mean = F.try_divide(F.col("hr_sum"), F.col("hr_n"))
    return aligned_df.select(
        "recording_id", *keep, "minute",
        F.when(F.col("has_hr_group"), round_to_long(mean)).alias("heart_rate"),
        F.when(F.col("has_step_group"),
               F.coalesce(F.col("step_n"), F.lit(0)).cast("long")).alias("step_count"),
    )
