"""Reports per watch, over all its recordings at once."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pulsefold.functions.identity import INVALID_PIN
from pulsefold.plans.grouped import GroupedJob

REST_MINUTES = 30


def merged_minutes(minutes: DataFrame) -> DataFrame:
    """One row per watch and minute from its recordings' minute rows.

    Heart rate and steps each come from the latest upload that has a value.
    """
    latest = F.struct("uploaded_at", "recording_id")

    def newest(value: str) -> F.Column:
        return F.max_by(value, F.when(F.col(value).isNotNull(), latest)).alias(value)

    return minutes.groupBy("pwid", "minute").agg(
        newest("heart_rate"), newest("step_count"), F.count(F.lit(1)).alias("n_recordings"))


def merge_watch_timelines(spark: SparkSession, folder: str) -> DataFrame:
    """One minute series per watch, in which no minute counts twice."""
    job = GroupedJob.from_folder(spark, folder)
    return merged_minutes(job.minutes_keeping("pwid", "uploaded_at").filter(F.col("pwid") != INVALID_PIN))


def resting_heart_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Each watch's lowest half-hour mean heart rate of the day without a step.

    A half hour belongs to the day it starts on.  Days are searched one by
    one, each with the minutes after midnight that its last half hours reach.
    """
    still = merge_watch_timelines(spark, folder).filter(
        F.col("heart_rate").isNotNull() & (F.col("step_count") == 0))
    reach = F.make_dt_interval(F.lit(0), F.lit(0), F.lit(REST_MINUTES - 1))
    dealt = still.select("pwid", "minute", "heart_rate", F.explode(F.array_distinct(F.array(
        F.to_date("minute"), F.to_date(F.col("minute") - reach)))).alias("day"))
    ahead = (Window.partitionBy("pwid", "day").orderBy(F.unix_seconds("minute"))
             .rangeBetween(0, (REST_MINUTES - 1) * 60))
    rests = (dealt.withColumn("n", F.count(F.lit(1)).over(ahead)).withColumn("total", F.sum("heart_rate").over(ahead))
             .filter((F.col("n") == REST_MINUTES) & (F.to_date("minute") == F.col("day"))))
    return rests.groupBy("pwid", "day").agg(
        F.min(F.struct("total", "minute")).alias("low"), F.count(F.lit(1)).alias("n_windows")).select(
        "pwid", "day", (F.col("low.total") / REST_MINUTES).alias("resting_heart_rate"),
        F.col("low.minute").alias("window_start"), "n_windows")


def heart_rate_rhythm(spark: SparkSession, folder: str) -> DataFrame:
    """Each watch's daily heart-rate rhythm: the 24-hour wave that fits its minutes best.

    The wave is ``level + amplitude * cos(2 pi (h - peak_hour) / 24)`` at hour ``h``
    of the day in UTC, by least squares.  ``r_squared`` is the share of the heart rate's variance
    that it explains.  Watches without a value in every hour of the day are left out.
    """
    angle = F.pmod(F.unix_seconds("minute"), F.lit(86400)) * (2 * math.pi / 86400)
    rows = merge_watch_timelines(spark, folder).filter(F.col("heart_rate").isNotNull()).select(
        "pwid", F.col("heart_rate").cast("double").alias("y"), F.cos(angle).alias("c"), F.sin(angle).alias("s"),
        F.hour("minute").alias("hour"))
    fits = rows.groupBy("pwid").agg(
        F.count(F.lit(1)).alias("minutes"), F.size(F.collect_set("hour")).alias("hours"),
        (F.min("y") == F.max("y")).alias("still"), F.var_pop("y").alias("yy"),
        *(F.avg(v).alias(f"mean_{v}") for v in "ycs"),
        *(F.covar_pop(a, b).alias(a + b) for a, b in ("cc", "ss", "cs", "cy", "sy"))).filter("hours = 24")
    # The two slopes of y on cosine and sine, from the normal equations.
    both = F.col("cc") * F.col("ss") - F.col("cs") * F.col("cs")
    fits = (fits.withColumn("b", F.when(F.col("still"), 0.0).otherwise((F.col("ss") * F.col("cy") - F.col("cs") * F.col("sy")) / both))
            .withColumn("d", F.when(F.col("still"), 0.0).otherwise((F.col("cc") * F.col("sy") - F.col("cs") * F.col("cy")) / both)))
    swing = ~F.col("still")
    peak = F.pmod(F.atan2("d", "b") * (12 / math.pi), F.lit(24.0))
    return fits.select(
        "pwid", "minutes", (F.col("mean_y") - F.col("b") * F.col("mean_c") - F.col("d") * F.col("mean_s")).alias("level"),
        F.hypot("b", "d").alias("amplitude"), F.when(swing, F.when(peak < 24, peak).otherwise(0.0)).alias("peak_hour"),
        F.when(swing, (F.col("b") * F.col("cy") + F.col("d") * F.col("sy")) / F.col("yy")).alias("r_squared"))
