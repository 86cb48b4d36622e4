"""Alerts for silent watches.  All syncs here are made up for the tests."""

import datetime as dt
import re

from pulsefold import schemas
from pulsefold.streaming.export import bucket_samples, samples_of
from pulsefold.streaming.silence import stream_silence_alerts
from tests.fixtures import header

START = dt.datetime(2024, 3, 4)
HEADERS = [header(1, "a/1.h5", text="A"), header(2, "a/2.hdf5", "flat", text="A"), header(3, "a/3.h5", text="B"),
           header(4, "a/4.h5", kind="int64", text="4"), header(5, "a/5.hdf5", "flat", text=None)]


def hours(h):
    return START + dt.timedelta(hours=h)


def land(spark, folder, syncs):
    """Syncs as (recording_id, layout, hour)."""
    grouped = [(rid, "Heart_rate", 0, None, None, hours(h)) for rid, layout, h in syncs if layout == "grouped"]
    flat = [(rid, 0, *[None] * 6, hours(h)) for rid, layout, h in syncs if layout == "flat"]
    for name, rows, schema in (("g", grouped, schemas.GROUPED_SAMPLES), ("f", flat, schemas.FLAT_SAMPLES)):
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(f"{folder}/{name}")


def test_alerts_open_close_and_give_way_to_late_syncs(spark, scratch):
    recordings = spark.createDataFrame(HEADERS, schemas.RECORDINGS)

    def drain():
        rows = stream_silence_alerts(spark, recordings, f"{scratch}/in/g", f"{scratch}/in/f", f"{scratch}/state").collect()
        return {(r.device, r.silent_since): r.resumed_at for r in rows}

    def told():
        rows = spark.read.parquet(f"{scratch}/state/notices").collect()
        return sorted((r.batch, r.event, r.device, r.silent_since) for r in rows)

    # B is silent from hour 1; A's pause of exactly a day is no silence.  Recording 1 has no flat samples.
    land(spark, f"{scratch}/in", [(1, "grouped", 0), (1, "grouped", 24), (3, "grouped", 1), (1, "flat", 30)])
    assert drain() == {("B", hours(1)): None}
    # Syncs without a watch still move the clock, so A falls silent as well.
    land(spark, f"{scratch}/in", [(4, "grouped", 60), (5, "flat", 50), (99, "grouped", 61)])
    assert drain() == {("B", hours(1)): None, ("A", hours(24)): None}
    # B syncs again.  A's other layout brings older syncs: it was silent later than thought.
    land(spark, f"{scratch}/in", [(3, "grouped", 62), (2, "flat", 36)])
    want = {("B", hours(1)): hours(62), ("A", hours(36)): None}
    assert drain() == want
    events = told()
    assert events == [(0, "raised", "B", hours(1)), (1, "raised", "A", hours(24)), (2, "closed", "B", hours(1)),
                      (2, "raised", "A", hours(36)), (2, "withdrawn", "A", hours(24))]
    # A restart without new samples repeats nothing.
    assert drain() == want and told() == events


def test_batches_read_their_own_buckets(spark, scratch):
    rows = [(rid, "Heart_rate", pos, 1.0, 1.0, START) for rid in range(40) for pos in (0, 1)]
    samples = bucket_samples(spark.createDataFrame(rows, schemas.GROUPED_SAMPLES), f"{scratch}/samples")
    batch = spark.createDataFrame([(3,), (4,), (400,)], "recording_id long")
    got = samples_of(samples, batch)
    assert sorted(map(tuple, got.collect())) == sorted(r for r in rows if r[0] in (3, 4))
    plan = got._jdf.queryExecution().toString()
    assert re.search(r"PartitionFilters: \[[^\]]*bucket", plan)
