"""Approximate statistics, audit sampling and learned activity patterns.

Approximate aggregates (``percentile_approx``, ``approx_count_distinct``)
keep a bounded sketch per group and merge sketches across partitions, so
they need neither a sort of the values nor a distinct set per group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsefold.functions.identity import INVALID_PIN
from pulsefold.functions.numeric import nan_to_null
from pulsefold.functions.time import minute_of
from pulsefold.operators import grouped as G
from pulsefold.plans.combined import daily_steps_all_layouts
from pulsefold.plans.grouped import GroupedJob
from pulsefold.session import materialize

# percentile_approx accuracy: the rank error is at most n / accuracy.
PERCENTILE_ACCURACY = 10000


def approx_heart_rate_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate 5th, 50th and 95th percentile of raw heart-rate samples."""
    job = GroupedJob.from_folder(spark, folder, headers_only=True)
    v = nan_to_null(F.col("value"))
    hr = job.samples.filter((F.col("sensor") == G.HEART) & minute_of(F.col("t")).isNotNull()
                            & v.isNotNull())
    q = F.percentile_approx(F.col("value"), [0.05, 0.5, 0.95], PERCENTILE_ACCURACY)
    agg = hr.groupBy("recording_id").agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
    return agg.join(job.valid.select("recording_id"), "recording_id", "left_semi").select(
        "recording_id", "n", F.col("q")[0].alias("p05"), F.col("q")[1].alias("p50"),
        F.col("q")[2].alias("p95"))


def approx_distinct_devices_per_day(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate number of distinct watches with timeline minutes per day."""
    job = GroupedJob.from_folder(spark, folder)
    m = job.minutes_with_pwid.select("pwid", F.to_date("minute").alias("day")).filter(
        F.col("pwid") != F.lit(INVALID_PIN))
    return m.groupBy("day").agg(F.approx_count_distinct("pwid", 0.02).alias("approx_devices"))


def approx_daily_step_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median and 90th percentile of device daily step totals."""
    d = daily_steps_all_layouts(spark, folder)
    q = F.percentile_approx(F.col("total_steps"), [0.5, 0.9], PERCENTILE_ACCURACY)
    agg = d.groupBy("day").agg(F.count(F.lit(1)).alias("n_devices"), q.alias("q"))
    return agg.select("day", "n_devices", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"))


def sample_minutes_audit(spark: SparkSession, folder: str, fraction: float = 0.01,
                         seed: int = 17) -> DataFrame:
    """Keep each grouped minute row independently with probability ``fraction``.

    The draw hashes the row's key with the seed, so it does not depend on
    partitioning or row order: the same seed gives the same rows.
    """
    buckets = 1_000_000
    m = GroupedJob.from_folder(spark, folder).minutes
    h = F.pmod(F.xxhash64(F.col("recording_id"), F.col("minute"), F.lit(seed)), F.lit(buckets))
    return m.filter(h < F.lit(int(round(fraction * buckets))))


def _device_day_profiles(job: GroupedJob) -> DataFrame:
    """Per (pwid, day): 24 hourly mean heart rates and 24 hourly step sums."""
    m = job.minutes_with_pwid.filter(F.col("pwid") != F.lit(INVALID_PIN))
    hourly = m.groupBy("pwid", F.to_date("minute").alias("day"),
                       F.hour("minute").alias("h")).agg(
        F.avg("heart_rate").alias("hr"), F.sum("step_count").alias("steps"))
    hours = range(24)
    return hourly.groupBy("pwid", "day").agg(
        *[F.max(F.when(F.col("h") == h, F.col("hr"))).alias(f"hr_{h:02d}") for h in hours],
        *[F.max(F.when(F.col("h") == h, F.col("steps"))).alias(f"steps_{h:02d}") for h in hours])


def activity_profile_clusters(spark: SparkSession, folder: str, k: int = 4,
                              seed: int = 7) -> DataFrame:
    """Cluster device-days by their hourly heart-rate and step profiles.

    Features are the 24 hourly mean heart rates and 24 hourly step sums of a
    device-day, with absent hours as 0 plus a wear indicator per hour, scaled
    to unit variance; k-means runs distributed in Spark ML.  Returns each
    device-day with its cluster and its distance to the cluster centre.
    """
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import StandardScaler, VectorAssembler

    job = GroupedJob.from_folder(spark, folder)
    p = _device_day_profiles(job)
    hr_cols = [f"hr_{h:02d}" for h in range(24)]
    step_cols = [f"steps_{h:02d}" for h in range(24)]
    feats = p.select(
        "pwid", "day",
        *[F.coalesce(F.col(c), F.lit(0.0)).alias(c) for c in hr_cols],
        *[F.coalesce(F.col(c), F.lit(0)).cast("double").alias(c) for c in step_cols],
        *[F.col(c).isNotNull().cast("double").alias(f"worn_{c[3:]}") for c in hr_cols],
        F.size(F.filter(F.array(*[F.col(c) for c in hr_cols]), lambda x: x.isNotNull()))
        .alias("hr_hours"),
        F.aggregate(F.array(*[F.coalesce(F.col(c), F.lit(0)) for c in step_cols]),
                    F.lit(0).cast("long"), lambda acc, x: acc + x).alias("day_steps"))
    inputs = hr_cols + step_cols + [f"worn_{h:02d}" for h in range(24)]
    vec = VectorAssembler(inputCols=inputs, outputCol="raw").transform(feats)
    scaled = StandardScaler(inputCol="raw", outputCol="features", withMean=False,
                            withStd=True).fit(vec).transform(vec)
    n_days = scaled.count()
    if n_days < 2:
        # k-means needs two points; a single device-day is its own cluster.
        return scaled.select("pwid", "day", F.lit(0).alias("cluster"),
                             F.lit(0.0).alias("distance"), "hr_hours", "day_steps")
    model = KMeans(k=min(k, n_days), seed=seed, featuresCol="features",
                   predictionCol="cluster").fit(scaled)
    centres = model.clusterCenters()
    out = model.transform(scaled)
    centre_arr = F.array(*[F.array(*[F.lit(float(x)) for x in c]) for c in centres])
    from pyspark.ml.functions import vector_to_array
    feat_arr = vector_to_array(F.col("features"))
    centre = F.element_at(centre_arr, F.col("cluster") + 1)
    dist = F.sqrt(F.aggregate(F.zip_with(feat_arr, centre, lambda a, b: (a - b) * (a - b)),
                              F.lit(0.0), lambda acc, x: acc + x))
    return out.select("pwid", "day", F.col("cluster").cast("int"), dist.alias("distance"),
                      "hr_hours", "day_steps")


def heart_rate_outlier_model(spark: SparkSession, folder: str,
                             threshold: float = 4.0) -> DataFrame:
    """Each watch's normal minute heart rate by hour of day, and deviations.

    The model per (pwid, hour of day) is the median of that watch's minute
    heart rates and their median absolute deviation.  Heart rates are whole
    numbers, so both come from counts per rate, which stay small for the
    busiest watch.  A minute is an outlier when its robust z-score,
    |hr - median| / (1.4826 * MAD), exceeds ``threshold``; the spread counts
    as 1 bpm at least.  ``n_minutes`` tells how many minutes the model rests
    on.  Returns every minute with heart rate, its baseline and its flag.
    """
    job = GroupedJob.from_folder(spark, folder)
    m = materialize(job.minutes_with_pwid.filter(F.col("heart_rate").isNotNull())
                    .filter(F.col("pwid") != F.lit(INVALID_PIN))
                    .withColumn("hour_of_day", F.hour("minute")))
    keys = ["pwid", "hour_of_day"]
    rates = m.groupBy(*keys, "heart_rate").agg(F.count(F.lit(1)).alias("n"))
    med = rates.groupBy(*keys).agg(F.percentile("heart_rate", 0.5, F.col("n")).alias("median_hr"),
                                   F.sum("n").alias("n_minutes"))
    mad = rates.join(med, keys).groupBy(*keys).agg(
        F.percentile(F.abs(F.col("heart_rate") - F.col("median_hr")), 0.5, F.col("n")).alias("mad"))
    model = med.join(mad, keys)
    scale = F.greatest(F.col("mad") * F.lit(1.4826), F.lit(1.0))
    scored = m.join(model, keys).withColumn(
        "z", (F.col("heart_rate") - F.col("median_hr")) / scale)
    return scored.select(
        "pwid", "recording_id", "minute", "hour_of_day", "heart_rate",
        F.col("median_hr").cast("double").alias("baseline"), F.col("mad").cast("double"),
        "n_minutes", "z",
        (F.abs(F.col("z")) > F.lit(threshold)).alias("is_outlier"))
