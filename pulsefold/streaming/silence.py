"""Alerts for watches that stopped syncing.

A watch is silent while more than a day passes between two of its syncs.  What
is kept per watch is its runs of activity: spans of time in which no two
successive syncs lie further apart than that.  Runs merge in any order, so both
sample streams may bring old and new syncs mixed, and a batch that is replayed
changes nothing.  A watch has one run more than it has alerts, so this state
stays small however many samples arrive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pulsefold.functions.identity import INVALID_PIN, UNKNOWN_DEVICE, resolve_device_id, resolve_pin
from pulsefold.schemas import FLAT_SAMPLES, GROUPED_SAMPLES
from pulsefold.session import materialize
from pulsefold.streaming.changes import current, newest, store_changes

SILENT_AFTER = "INTERVAL 24 HOURS"
KEY = ["device"]
RUNS = "device string, runs array<struct<start:timestamp,end:timestamp>>"
ALERTS = "device string, silent_since timestamp, resumed_at timestamp"


def watch_of_recording(recordings: DataFrame) -> DataFrame:
    """(recording_id, layout, device) of the recordings that name a watch."""
    device = (F.when(F.col("layout") == "grouped", resolve_pin(F.col("attr_kind"), F.col("attr_text")))
              .when(F.col("layout") == "flat", resolve_device_id(F.col("attr_text"))))
    return recordings.select("recording_id", "layout", device.alias("device")).filter(
        ~F.col("device").isin(INVALID_PIN, UNKNOWN_DEVICE))


def daily_spans(syncs: DataFrame, watches: DataFrame) -> DataFrame:
    """(device, start, end): first and last sync of each watch and day.

    Syncs that belong to no watch come under a null device: they still tell how
    late it is.  Samples shrink to one row per recording and day before the join.
    """
    seen = [F.min("synced_at").alias("start"), F.max("synced_at").alias("end")]
    days = (syncs.filter(F.col("synced_at").isNotNull())
            .groupBy("recording_id", "layout", F.to_date("synced_at").alias("day")).agg(*seen))
    return (days.join(watches, ["recording_id", "layout"], "left").groupBy("device", "day")
            .agg(F.min("start").alias("start"), F.max("end").alias("end")).drop("day"))


def merged_runs(spans: DataFrame) -> DataFrame:
    """(device, runs) from overlapping or nearby (device, start, end), runs in order."""
    before = Window.partitionBy("device").orderBy("start", "end")
    reached = F.max("end").over(before.rowsBetween(Window.unboundedPreceding, -1))
    opens = F.when(F.col("start") > reached + F.expr(SILENT_AFTER), 1).otherwise(0)
    numbered = spans.withColumn("_opens", opens).withColumn("_run", F.sum("_opens").over(before))
    return (numbered.groupBy("device", "_run").agg(F.min("start").alias("start"), F.max("end").alias("end"))
            .groupBy("device").agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("runs")))


def alerts_of(runs: DataFrame) -> DataFrame:
    """Every silence between two runs, and those that last until the newest sync of any watch.

    An alert that is still open has no ``resumed_at``.
    """
    clock = runs.agg(F.max(F.element_at("runs", -1)["end"]).alias("clock"))  # one row
    stretches = F.transform("runs", lambda run, i: F.struct(
        run["end"].alias("silent_since"), F.get("runs", i + 1)["start"].alias("resumed_at")))
    return (runs.filter(F.col("device").isNotNull()).select("device", F.explode(stretches).alias("s"))
            .select("device", "s.*").join(F.broadcast(clock))
            .filter(F.col("resumed_at").isNotNull() | (F.col("clock") > F.col("silent_since") + F.expr(SILENT_AFTER)))
            .drop("clock"))


def _runs(spark: SparkSession, state: str, last: int | None = None) -> DataFrame:
    rows = current(spark, f"{state}/runs", last)
    return spark.createDataFrame([], RUNS) if rows is None else newest(rows, KEY).select("device", "runs")


def _notices(before: DataFrame, after: DataFrame) -> DataFrame:
    """What to tell staff: alerts 'raised', 'closed', or 'withdrawn' since older syncs arrived late."""
    key = ["device", "silent_since"]
    both = before.withColumnRenamed("resumed_at", "was").withColumn("_old", F.lit(True)).join(
        after.withColumn("_new", F.lit(True)), key, "full")
    event = (F.when(F.col("_new").isNull(), F.lit("withdrawn"))
             .when(F.col("resumed_at").isNotNull() & ~F.col("was").eqNullSafe(F.col("resumed_at")), F.lit("closed"))
             .when(F.col("_old").isNull() | (F.col("was").isNotNull() & F.col("resumed_at").isNull()), F.lit("raised")))
    return both.select(*key, "resumed_at", event.alias("event")).filter(F.col("event").isNotNull())


def _watcher(watches: DataFrame, state: str):
    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        before = _runs(spark, state, batch_id - 1)
        spans = materialize(daily_spans(batch, watches))
        # Only watches that synced in this batch are merged and stored again.
        seen = spans.select(F.col("device").alias("_device")).distinct()
        held = (before.join(seen, F.col("device").eqNullSafe(F.col("_device")), "left_semi")
                .select("device", F.explode("runs").alias("run")).select("device", "run.*"))
        store_changes(merged_runs(spans.unionByName(held)), batch_id, f"{state}/runs", KEY)
        (_notices(alerts_of(before), alerts_of(_runs(spark, state, batch_id))).write.mode("overwrite")
         .parquet(f"{state}/notices/batch={batch_id}"))
    return handle


def stream_silence_alerts(spark: SparkSession, recordings: DataFrame, grouped_dir: str, flat_dir: str,
                          state: str, files_per_batch: int = 1) -> DataFrame:
    """Drain both sample folders; return every silence of more than a day so far.

    After each batch, ``<state>/notices`` holds what changed: an alert is raised
    while its watch is still silent, and closed when the watch syncs again.
    Rerunning with the same ``state`` resumes.
    """
    syncs = None
    for layout, folder, schema in (("grouped", grouped_dir, GROUPED_SAMPLES), ("flat", flat_dir, FLAT_SAMPLES)):
        rows = (spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(folder)
                .select("recording_id", "synced_at", F.lit(layout).alias("layout")))
        syncs = rows if syncs is None else syncs.unionByName(rows)
    query = (syncs.writeStream.option("checkpointLocation", f"{state}/progress")
             .foreachBatch(_watcher(watch_of_recording(recordings), state))
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return alerts_of(_runs(spark, state))
