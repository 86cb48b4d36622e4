"""Minute tables kept current while samples arrive as a stream.

The streaming part is the sample aggregation on ``(recording_id, minute)``,
the same one the batch jobs run.  It runs in update mode: every micro-batch
emits the minutes whose running aggregates changed, however late their
samples came, and ``foreachBatch`` appends them as a change table keyed by
batch id.  Replaying a batch after a restart overwrites the same batch
folder, so nothing is lost or counted twice.  Every 16 batches the changes are
folded into a base table, so reading does not grow with the number of batches.
Readers take the newest row per minute and apply the same timeline and rounding rules as the batch
jobs; the table stays readable while it grows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pulsefold.functions.numeric import nan_to_null, round_to_long
from pulsefold.functions.time import minute_of
from pulsefold.operators import flat as FL
from pulsefold.operators import grouped as G
from pulsefold.plans.combined import daily_steps_of, device_minutes_of
from pulsefold.plans.flat import FlatJob
from pulsefold.plans.grouped import GroupedJob
from pulsefold.schemas import FLAT_SAMPLES, GROUPED_SAMPLES
from pulsefold.session import child_names, path_exists
from pulsefold.streaming.changes import current, newest, store_changes, summed

KEYS = ["recording_id", "minute"]


def start_changes(stats: DataFrame, state: str, trigger_once: bool = True,
                  keys: list[str] = KEYS) -> StreamingQuery:
    """Run a streaming aggregate into ``<state>/changes`` with progress in ``<state>/progress``."""
    w = (stats.writeStream.outputMode("update")
         .option("checkpointLocation", f"{state}/progress")
         .foreachBatch(lambda batch, batch_id: store_changes(batch, batch_id, f"{state}/changes", keys)))
    w = w.trigger(availableNow=True) if trigger_once else w
    return w.start()


def read_changes(spark: SparkSession, state: str, schema_of: DataFrame, keys: list[str] = KEYS) -> DataFrame:
    """Newest aggregate row per key, by default (recording_id, minute), written so far."""
    rows = current(spark, f"{state}/changes")
    if rows is None:
        return spark.createDataFrame([], schema_of.schema)
    return newest(rows, keys).select(*schema_of.columns)


class _StreamedGroupedJob(GroupedJob):
    """A grouped job whose minute statistics come from the change table."""

    def __init__(self, recordings: DataFrame, stats: DataFrame):
        super().__init__(recordings, samples=None)
        self.__dict__["stats"] = stats


class _StreamedFlatJob(FlatJob):
    def __init__(self, recordings: DataFrame, stats: DataFrame):
        super().__init__(recordings, samples=None)
        self.__dict__["stats"] = stats


def run_grouped_minutes(recordings: DataFrame, samples: DataFrame, state: str,
                        trigger_once: bool = True) -> StreamingQuery:
    """Start (or resume) the grouped minute aggregation over a sample stream."""
    return start_changes(G.minute_stats(samples), state, trigger_once)


def read_grouped_minutes(spark: SparkSession, recordings: DataFrame, state: str,
                         template: DataFrame) -> DataFrame:
    stats = read_changes(spark, state, template)
    return _StreamedGroupedJob(recordings, stats).minutes


def run_flat_minutes(recordings: DataFrame, samples: DataFrame, state: str,
                     trigger_once: bool = True) -> StreamingQuery:
    return start_changes(FL.minute_stats(samples), state, trigger_once)


def read_flat_minutes(spark: SparkSession, recordings: DataFrame, state: str,
                      template: DataFrame) -> DataFrame:
    stats = read_changes(spark, state, template)
    return _StreamedFlatJob(recordings, stats).minutes


def grouped_minutes_job(recordings: DataFrame, stats: DataFrame) -> GroupedJob:
    return _StreamedGroupedJob(recordings, stats)


def flat_minutes_job(recordings: DataFrame, stats: DataFrame) -> FlatJob:
    return _StreamedFlatJob(recordings, stats)


# Heart-rate minutes with a lateness rule.

LATE_AFTER = "INTERVAL 24 HOURS"


def hr_lateness_stats(samples: DataFrame) -> DataFrame:
    """Per (recording_id, minute): on-time heart-rate sum and count, late count.

    A sample is late when it synced more than 24 hours after its minute
    ended.  The rule is a property of each sample, so the result does not
    depend on how the stream was cut into batches; a minute's on-time value
    is final once the stream's sync clock passes its end plus 24 hours, and
    later samples only raise ``n_late``.
    """
    v = nan_to_null(F.col("value"))
    s = samples.filter(F.col("sensor") == G.HEART).withColumn("minute", minute_of(F.col("t")))
    s = s.filter(F.col("minute").isNotNull() & v.isNotNull())
    close = F.col("minute") + F.expr("INTERVAL 1 MINUTE") + F.expr(LATE_AFTER)
    late = F.col("synced_at") > close
    return s.groupBy(*KEYS).agg(
        F.sum(F.when(~late, v)).alias("on_time_sum"),
        F.count(F.when(~late, F.lit(1))).alias("n_on_time"),
        F.count(F.when(late, F.lit(1))).alias("n_late"))


def hr_lateness_minutes(stats: DataFrame, valid_ids: DataFrame) -> DataFrame:
    return stats.join(valid_ids, "recording_id", "left_semi").select(
        *KEYS, round_to_long(F.try_divide(F.col("on_time_sum"), F.col("n_on_time")))
        .alias("heart_rate"), "n_on_time", "n_late")


def _sample_stream(spark: SparkSession, folder: str, schema, files_per_batch: int) -> DataFrame:
    return (spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch)
            .parquet(folder))


def _template(spark: SparkSession, stats_fn, schema) -> DataFrame:
    return stats_fn(spark.createDataFrame([], schema))


def stream_grouped_minutes(spark: SparkSession, recordings: DataFrame, samples_dir: str,
                           state: str, files_per_batch: int = 1) -> DataFrame:
    """Drain the grouped sample files landed in ``samples_dir`` and return the
    current dense minute table.  Rerunning with the same ``state`` resumes."""
    stream = _sample_stream(spark, samples_dir, GROUPED_SAMPLES, files_per_batch)
    run_grouped_minutes(recordings, stream, state).awaitTermination()
    return read_grouped_minutes(spark, recordings, state,
                                _template(spark, G.minute_stats, GROUPED_SAMPLES))


def stream_flat_minutes(spark: SparkSession, recordings: DataFrame, samples_dir: str,
                        state: str, files_per_batch: int = 1) -> DataFrame:
    stream = _sample_stream(spark, samples_dir, FLAT_SAMPLES, files_per_batch)
    run_flat_minutes(recordings, stream, state).awaitTermination()
    return read_flat_minutes(spark, recordings, state,
                             _template(spark, FL.minute_stats, FLAT_SAMPLES))


def stream_hr_minutes(spark: SparkSession, recordings: DataFrame, samples_dir: str,
                      state: str, files_per_batch: int = 1) -> DataFrame:
    """Streamed heart-rate minutes with on-time and late sample counts.

    Sums and counts of separate batches add up, so each batch is aggregated on
    its own and no minute is held in memory between batches.  A second stream
    over the same files keeps the totals per recording that decide which
    recordings are valid.
    """
    counts = f"{state}/lateness/changes"

    def store(batch: DataFrame, batch_id: int) -> None:
        store_changes(hr_lateness_stats(batch), batch_id, counts, KEYS, summed)

    hr_q = (_sample_stream(spark, samples_dir, GROUPED_SAMPLES, files_per_batch).writeStream
            .option("checkpointLocation", f"{state}/lateness/progress")
            .foreachBatch(store).trigger(availableNow=True).start())
    totals_q = start_changes(G.sample_totals(
        _sample_stream(spark, samples_dir, GROUPED_SAMPLES, files_per_batch)), f"{state}/totals", keys=["recording_id"])
    hr_q.awaitTermination()
    totals_q.awaitTermination()
    parts = current(spark, counts)
    hr = _template(spark, hr_lateness_stats, GROUPED_SAMPLES) if parts is None else summed(parts, KEYS)
    totals = read_changes(spark, f"{state}/totals", _template(spark, G.sample_totals, GROUPED_SAMPLES), ["recording_id"])
    valid = G.validate(G.grouped_inputs(recordings), totals).filter("valid").select("recording_id")
    return hr_lateness_minutes(hr, valid)


def _changed_since(spark: SparkSession, changes: str, batch: int) -> tuple[int, DataFrame | None]:
    """The last batch written, and the recordings that batches after ``batch`` changed."""
    numbers = sorted(int(c.split("=")[1]) for c in child_names(spark, f"{changes}/batches"))
    paths = [f"{changes}/batches/batch={n}" for n in numbers if n > batch]
    return max(numbers, default=-1), spark.read.parquet(*paths).select("recording_id").distinct() if paths else None


def _update_day_totals(spark: SparkSession, recordings: DataFrame, state: str) -> DataFrame:
    """Each recording's steps per day, stored; only recordings with new samples are summed again.

    A version is complete once it notes up to which batches it goes, so after a stop
    the same recordings are taken up again.
    """
    totals = f"{state}/totals"
    versions = sorted(v for v in child_names(spark, totals) if path_exists(spark, f"{totals}/{v}/upto/_SUCCESS"))
    before = spark.read.parquet(f"{totals}/{versions[-1]}/days") if versions else None
    upto = spark.read.parquet(f"{totals}/{versions[-1]}/upto").first() if versions else {"grouped": -1, "flat": -1}
    jobs, last, changed = {}, {}, []
    for layout, job, stats_of, schema in (("grouped", grouped_minutes_job, G.minute_stats, GROUPED_SAMPLES),
                                          ("flat", flat_minutes_job, FL.minute_stats, FLAT_SAMPLES)):
        last[layout], ids = _changed_since(spark, f"{state}/{layout}/changes", upto[layout])
        ids = recordings.select("recording_id").limit(0) if ids is None else ids
        stats = read_changes(spark, f"{state}/{layout}", _template(spark, stats_of, schema))
        jobs[layout] = job(recordings.join(ids, "recording_id", "left_semi"), stats.join(ids, "recording_id", "left_semi"))
        changed.append(ids)
    if before is not None and last == upto.asDict():
        return before
    days = (device_minutes_of(jobs["grouped"], jobs["flat"]).groupBy("layout", "recording_id", "device", "day")
            .agg(F.sum("step_count").alias("step_count")))
    if before is not None:
        days = days.unionByName(before.join(changed[0].unionAll(changed[1]), "recording_id", "left_anti"))
    version = f"{totals}/v{int(versions[-1][1:]) + 1 if versions else 0:06d}"
    days.write.mode("overwrite").parquet(f"{version}/days")
    spark.createDataFrame([(last["grouped"], last["flat"])], "grouped long, flat long").write.mode("overwrite").parquet(f"{version}/upto")
    return spark.read.parquet(f"{version}/days")


def stream_daily_steps(spark: SparkSession, recordings: DataFrame, grouped_dir: str,
                       flat_dir: str, state: str, files_per_batch: int = 1) -> DataFrame:
    """Daily step totals per device while both sample tables stream in, from stored day totals per recording."""
    g_stream = _sample_stream(spark, grouped_dir, GROUPED_SAMPLES, files_per_batch)
    f_stream = _sample_stream(spark, flat_dir, FLAT_SAMPLES, files_per_batch)
    qg = start_changes(G.minute_stats(g_stream), f"{state}/grouped")
    qf = start_changes(FL.minute_stats(f_stream), f"{state}/flat")
    qg.awaitTermination()
    qf.awaitTermination()
    return daily_steps_of(_update_day_totals(spark, recordings, state))
