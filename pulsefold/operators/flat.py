"""Operators of the flat layout, where all sensors share one clock.

As in the grouped layout, raw rows are aggregated once on
``(recording_id, minute)``; rows with an unusable time fall into a group of
their own, which still contributes the array lengths that the validation
compares.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulsefold.functions.numeric import (
    nan_to_null,
    round_2dp,
    round_to_long,
    truncate_to_long,
)
from pulsefold.functions.paths import flat_accepts
from pulsefold.functions.time import minute_of
from pulsefold.operators.grouped import has, no_minute

# The six parallel arrays of a flat file, by their stored names.
FLAT_DATASETS = ("timestamps", "HR", "Steps", "X", "Y", "Z")


def flat_inputs(recordings: DataFrame) -> DataFrame:
    """Recordings the flat job takes: layout 'flat' and a lower-case .hdf5 name."""
    return recordings.filter((F.col("layout") == "flat") & flat_accepts(F.col("path")))


def zip_samples(samples: DataFrame) -> DataFrame:
    """Sample rows under the document's names, stored NaN turned into null."""
    return samples.select(
        "recording_id", "pos",
        nan_to_null(F.col("timestamps")).alias("t"),
        nan_to_null(F.col("HR")).alias("heart_rate"),
        nan_to_null(F.col("Steps")).alias("steps"),
        nan_to_null(F.col("X")).alias("x"),
        nan_to_null(F.col("Y")).alias("y"),
        nan_to_null(F.col("Z")).alias("z"),
    )


def minute_stats(samples: DataFrame) -> DataFrame:
    """One row per (recording_id, minute): means, step sum and array lengths.

    Rows with an unusable time land in the ``no_minute()`` group, where
    n_samples is 0.  Means and the sum skip NaN; ``*_len`` count non-null
    entries (NaN counts) of each array and only matter summed per recording.
    """
    s = samples.withColumn("m", minute_of(F.col("timestamps")))
    timed = F.col("m").isNotNull()

    def clean(c: str) -> Column:
        return F.when(timed, nan_to_null(F.col(c)))

    return s.groupBy("recording_id", F.coalesce(F.col("m"), no_minute()).alias("minute")).agg(
        *[F.count(c).alias(f"{c}_len") for c in FLAT_DATASETS],
        F.count(F.col("m")).alias("n_samples"),
        F.avg(clean("HR")).alias("hr_mean"),
        F.avg(clean("X")).alias("x_mean"),
        F.avg(clean("Y")).alias("y_mean"),
        F.avg(clean("Z")).alias("z_mean"),
        F.coalesce(F.sum(clean("Steps")), F.lit(0.0)).alias("steps_sum"),
    )


def recording_stats(stats: DataFrame) -> DataFrame:
    """Per recording: the length of each of the six arrays."""
    return stats.groupBy("recording_id").agg(
        *[F.sum(f"{c}_len").alias(f"{c}_len") for c in FLAT_DATASETS])


def sample_totals(samples: DataFrame) -> DataFrame:
    """The same totals straight from the samples, where no minutes are needed."""
    return samples.groupBy("recording_id").agg(*[F.count(c).alias(f"{c}_len") for c in FLAT_DATASETS])


def reject_reason() -> Column:
    """The first rule a flat recording fails, or null."""
    datasets = F.col("datasets")
    missing = F.lit(False)
    for name in FLAT_DATASETS:
        missing = missing | ~has(datasets, name)
    lengths = [F.coalesce(F.col(f"{c}_len"), F.lit(0)) for c in FLAT_DATASETS]
    mismatch = F.greatest(*lengths) != F.least(*lengths)
    return (F.when(F.col("decode_error").isNotNull(), F.lit("decode_error"))
            .when(missing, F.lit("missing_dataset"))
            .when(mismatch, F.lit("length_mismatch")))


def validate(inputs: DataFrame, rec_stats: DataFrame) -> DataFrame:
    return (inputs.join(rec_stats, "recording_id", "left")
            .withColumn("reason", reject_reason())
            .withColumn("valid", F.col("reason").isNull()))


def rollup(stats: DataFrame, valid: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Unrounded per-minute values of valid recordings, observed minutes only.

    ``valid`` holds one row per valid recording; ``keep`` names its columns
    to carry onto the minutes.
    """
    observed = stats.filter(F.col("n_samples") > 0)
    return observed.join(valid.select("recording_id", *keep), "recording_id").select(
        "recording_id", *keep, "minute", "hr_mean", "x_mean", "y_mean", "z_mean",
        "steps_sum", "n_samples")


def sparse_minutes(rolled: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Document values: half-even heart rate, two-decimal axes, truncated steps."""
    return rolled.select(
        "recording_id", *keep, "minute",
        round_to_long(F.col("hr_mean")).alias("heart_rate"),
        round_2dp(F.col("x_mean")).alias("x"),
        round_2dp(F.col("y_mean")).alias("y"),
        round_2dp(F.col("z_mean")).alias("z"),
        truncate_to_long(F.col("steps_sum")).alias("step_count"),
    )
