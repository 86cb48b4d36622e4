"""Exports, incremental runs, upserts and streams on small hand-built folders."""

import json
import os

import pytest
from pyspark.sql import functions as F

from pulsefold import schemas
from pulsefold.plans import combined, flat, grouped, stored, upserts
from pulsefold.session import fresh_dir
from pulsefold.sources.tables import read_flat_samples, read_grouped_samples, read_recordings
from pulsefold.streaming import changes as stream_changes
from pulsefold.streaming import export as stream_export
from pulsefold.streaming import landing
from pulsefold.streaming import minutes as stream_minutes
from tests.conftest import data_root
from tests.fixtures import (
    FL1, GR1_ACC, GR1_HR, GR1_STEPS, UPLOAD, flat_rows, grouped_rows, header, write_folder,
)
import datetime as dt

DAY2 = UPLOAD + dt.timedelta(days=1)


def small_folder(spark, root):
    headers = [
        header(1, "a/x/rec.h5"),
        header(2, "a/x/rec.h5", uploaded=DAY2),            # re-upload of 1, a later day
        header(3, "b/other.h5", kind="int64", text="7"),
        header(4, "b/bad.h5", error="truncated file"),
        header(5, "in/w.hdf5", layout="flat", text="D7"),
        header(6, "in/w.hdf5", layout="flat", text="D7", uploaded=DAY2),  # re-upload
        header(7, "in/e.hdf5", layout="flat", text="D8"),                 # no samples
    ]
    g = (grouped_rows(1, GR1_ACC, GR1_HR, GR1_STEPS) + grouped_rows(2, GR1_ACC, GR1_HR[:3])
         + grouped_rows(3, GR1_ACC, GR1_HR, GR1_STEPS))
    f = flat_rows(5, FL1) + flat_rows(6, FL1[:2])
    return write_folder(spark, root, headers, g, f)


def files_under(folder):
    out = {}
    for dirpath, _, names in os.walk(folder):
        for n in names:
            p = os.path.join(dirpath, n)
            out[os.path.relpath(p, folder)] = open(p, encoding="utf-8").read()
    return out


def test_upsert_one_upload_at_a_time_equals_one_merge(spark, scratch):
    folder = small_folder(spark, os.path.join(scratch, "in"))
    once = sorted(tuple(r) for r in upserts.upsert_grouped_minutes(
        spark, folder, os.path.join(scratch, "t1")).collect())
    rec = read_recordings(spark, folder)
    samples = read_grouped_samples(spark, folder)
    table = os.path.join(scratch, "t2")
    for day in (UPLOAD, DAY2):
        todays = rec.filter(F.col("uploaded_at") == F.lit(day))
        job = grouped.GroupedJob(todays, samples)
        merged = upserts.merge_minutes(spark, table, job)
    stepwise = sorted(tuple(r) for r in merged.select(*upserts.GROUPED_COLS).collect())
    assert stepwise == once
    assert {r[2] for r in once} == {2, 3}


def test_empty_reupload_clears_its_path(spark, scratch):
    headers = [header(5, "in/w.hdf5", layout="flat"), header(6, "in/w.hdf5", layout="flat", uploaded=DAY2)]
    folder = write_folder(spark, os.path.join(scratch, "in"), headers, flat=flat_rows(5, FL1))
    assert upserts.upsert_flat_minutes(spark, folder, os.path.join(scratch, "t1")).count() == 0
    table = os.path.join(scratch, "t2")
    rec, samples = read_recordings(spark, folder), read_flat_samples(spark, folder)
    first = upserts.merge_minutes(spark, table, flat.FlatJob(rec.filter("recording_id = 5"), samples))
    assert first.count() > 0
    assert upserts.merge_minutes(spark, table, flat.FlatJob(rec.filter("recording_id = 6"), samples)).count() == 0


def test_a_merge_rewrites_only_its_buckets(spark, scratch):
    headers = [header(i, f"in/{i}.hdf5", layout="flat") for i in range(12)]
    headers.append(header(20, "in/3.hdf5", layout="flat", uploaded=DAY2))
    folder = write_folder(spark, os.path.join(scratch, "in"), headers,
                          flat=[r for h in headers for r in flat_rows(h[0], FL1[:2])])
    rec, samples, table = read_recordings(spark, folder), read_flat_samples(spark, folder), os.path.join(scratch, "t")
    upserts.merge_minutes(spark, table, flat.FlatJob(rec.filter("recording_id < 20"), samples), buckets=8)
    merged = upserts.merge_minutes(spark, table, flat.FlatJob(rec.filter("recording_id = 20"), samples))
    assert {r.recording_id for r in merged.collect()} == {*range(12), 20} - {3}
    buckets = lambda version: [d for d in os.listdir(os.path.join(table, version, "minutes")) if d.startswith("bucket=")]
    assert len(buckets("v000000")) > 1 and len(buckets("v000001")) == 1
    # Nothing new: no bucket is written.
    assert upserts.merge_minutes(spark, table, flat.FlatJob(rec, samples)).count() == merged.count()
    assert sorted(d for d in os.listdir(table)) == ["v000000", "v000001"]


def test_stored_files_become_documents(spark, scratch):
    folder = os.path.join(data_root(), "sf0.001")
    root = os.path.join(scratch, "converted")
    got = stored.convert_stored_files(spark, folder, root).collect()
    heads = {r.file_id: r for r in stored.scan_recording_headers(spark, folder).collect()}
    assert len(got) == len(heads)
    assert sorted(map(str, stored.convert_stored_files(spark, folder, root).collect())) == sorted(map(str, got))
    assert {r.file_id for r in got if r.reason == "decode_error"} == {
        k for k, r in heads.items() if r.decode_error is not None}
    good = [r for r in got if r.result == "success"]
    assert good and {r.layout for r in good} == {"grouped", "flat"}
    for r in good:
        with open(os.path.join(root, r.path), encoding="utf-8") as fh:
            doc = json.loads(fh.read())
        assert len(doc["data"]) == r.minutes
        assert doc["pwid" if r.layout == "grouped" else "deviceid"] == r.device


def test_stream_equals_batch_and_restart(spark, scratch):
    folder = small_folder(spark, os.path.join(scratch, "in"))
    rec = read_recordings(spark, folder)
    samples = read_grouped_samples(spark, folder)
    landing = os.path.join(scratch, "landing")
    state = fresh_dir(spark, "stream-test")
    # First arrival, drain, then a second arrival and a restart from saved progress.
    samples.filter("recording_id = 1").coalesce(1).write.mode("append").parquet(landing)
    stream_minutes.stream_grouped_minutes(spark, rec, landing, state)
    samples.filter("recording_id != 1").coalesce(1).write.mode("append").parquet(landing)
    got = stream_minutes.stream_grouped_minutes(spark, rec, landing, state)
    batch = grouped.GroupedJob(rec, samples).minutes
    assert sorted(tuple(r) for r in got.collect()) == sorted(tuple(r) for r in batch.collect())


def landed(df, folder, part):
    df.filter(part).coalesce(1).write.mode("append").parquet(folder)


@pytest.mark.parametrize("compact_every", [1, 2, 16])
def test_streams_go_on_after_a_restart(spark, scratch, monkeypatch, compact_every):
    """Minutes, late samples and day totals: two arrivals with a stop between them equal one run over all."""
    monkeypatch.setattr(stream_changes, "COMPACT_EVERY", compact_every)
    folder = small_folder(spark, os.path.join(scratch, "in"))
    rec = read_recordings(spark, folder)
    g, f = read_grouped_samples(spark, folder), read_flat_samples(spark, folder)
    # Recordings 1 and 5 arrive in both parts, the others in one.
    parts = ["recording_id in (1, 5) and pos < 2", "not (recording_id in (1, 5) and pos < 2)"]
    runs = {
        "flat": lambda at, state: stream_minutes.stream_flat_minutes(spark, rec, f"{at}/f", state),
        "hr": lambda at, state: stream_minutes.stream_hr_minutes(spark, rec, f"{at}/g", state),
        "steps": lambda at, state: stream_minutes.stream_daily_steps(spark, rec, f"{at}/g", f"{at}/f", state),
    }
    for part in parts:
        landed(g, f"{scratch}/land/g", part)
        landed(f, f"{scratch}/land/f", part)
        got = {k: sorted(map(tuple, run(f"{scratch}/land", f"{scratch}/{k}").collect()), key=str) for k, run in runs.items()}
    assert got["flat"] == sorted(map(tuple, flat.FlatJob(rec, f).minutes.collect()), key=str)
    assert got["steps"] == sorted(map(tuple, combined.daily_steps_all_layouts(spark, folder).collect()), key=str)
    assert got["hr"] == sorted(map(tuple, runs["hr"](f"{scratch}/land", f"{scratch}/once").collect()), key=str)
    assert len(got["steps"]) > 1 and got["hr"]


def test_late_sample_counts_hold_no_minutes_between_batches(spark, scratch):
    folder = small_folder(spark, os.path.join(scratch, "in"))
    landed(read_grouped_samples(spark, folder), f"{scratch}/land", "true")
    assert stream_minutes.stream_hr_minutes(
        spark, read_recordings(spark, folder), f"{scratch}/land", f"{scratch}/state").collect()
    # Only the totals per recording are kept in a state store.
    kept = [name for name in os.listdir(f"{scratch}/state") if os.path.exists(f"{scratch}/state/{name}/progress/state")]
    assert kept == ["totals"]


def test_discovery_and_export_go_on_after_a_restart(spark, scratch):
    folder = small_folder(spark, os.path.join(scratch, "in"))
    rec, g, f = read_recordings(spark, folder), read_grouped_samples(spark, folder), read_flat_samples(spark, folder)
    listing = spark.createDataFrame([(i, f"a/{i}.h5", 1, UPLOAD, None) for i in (1, 2, 2, 3)], schemas.LANDING_FILES)
    for part in ("{} <= 2", "{} >= 2"):  # one object is listed again
        landed(listing, f"{scratch}/listing", part.format("file_id"))
        landed(rec, f"{scratch}/uploads", part.format("recording_id").replace(">=", ">"))
        found = landing.stream_landing_discovery(spark, f"{scratch}/listing", f"{scratch}/found").collect()
        rows = stream_export.stream_export(spark, f"{scratch}/uploads", g, f, f"{scratch}/export").collect()
    assert sorted(r.file_id for r in found) == [1, 2, 3]
    assert sorted(r.recording_id for r in rows) == list(range(1, 8))
    stream_export.stream_export(spark, f"{scratch}/uploads", g, f, f"{scratch}/export-once")
    assert files_under(f"{scratch}/export/files") == files_under(f"{scratch}/export-once/files")
