"""Hand-worked cases of the grouped and flat jobs."""

import datetime as dt
import json

from pyspark.sql import functions as F

from pulsefold.plans import FlatJob, GroupedJob
from tests.fixtures import (
    FL1, GR1_ACC, GR1_HR, GR1_STEPS, GROUPED_DATASETS, frames, flat_rows, grouped_rows, header,
)


def minute(h, m):
    return dt.datetime(2024, 1, 1, h, m)


def grouped_job(spark, headers, grouped):
    rec, g, _ = frames(spark, headers, grouped)
    return GroupedJob(rec, g)


def rows_of(df, cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


def test_gr1_dense_minutes(spark):
    job = grouped_job(spark, [header(1, "x/rec.h5")],
                      grouped_rows(1, GR1_ACC, GR1_HR, GR1_STEPS))
    got = rows_of(job.minutes, ["minute", "heart_rate", "step_count"])
    assert got == [(minute(0, 58), 70, 3), (minute(0, 59), 72, 0), (minute(1, 0), None, 1),
                   (minute(1, 1), 80, 0), (minute(1, 2), 65, 0)]
    m = job.manifest.collect()[0]
    assert (m.result, m.pwid, m.timestamp, m.path) == (
        "success", "P001", "2024-01-01T00:00:00Z", "out/P001_20240101-000000_rec.json")


def test_gr1_document_json(spark):
    job = grouped_job(spark, [header(1, "x/rec.h5")], grouped_rows(1, GR1_ACC, GR1_HR, GR1_STEPS))
    doc = job.documents.select(F.to_json(F.struct("pwid", "device", "metadata", "data"),
                                         {"ignoreNullFields": "false"})).first()[0]
    parsed = json.loads(doc)
    assert list(parsed) == ["pwid", "device", "metadata", "data"]
    assert parsed["metadata"] == {"version": "1.0", "units": {
        "heartRate": "bpm", "stepCount": "count", "acceleration": "mg"}}
    assert parsed["data"][2] == {"timestamp": "2024-01-01T01:00:00Z", "heart_rate": None,
                                 "step_count": 1}
    assert [r["timestamp"] for r in parsed["data"]] == sorted(r["timestamp"] for r in parsed["data"])


def test_absent_groups_null_and_empty_step_group_zero(spark):
    no_hr = header(1, "a.h5", groups=["Accelerometer", "Step_count"])
    no_steps = header(2, "b.h5", groups=["Accelerometer", "Heart_rate"])
    empty_steps = header(3, "c.h5")
    samples = (grouped_rows(1, GR1_ACC, GR1_HR, GR1_STEPS) + grouped_rows(2, GR1_ACC, GR1_HR, GR1_STEPS)
               + grouped_rows(3, GR1_ACC, GR1_HR, ()))
    job = grouped_job(spark, [no_hr, no_steps, empty_steps], samples)
    got = {rid: (hrs, steps) for rid, hrs, steps in job.minutes.groupBy("recording_id").agg(
        F.collect_list("heart_rate"), F.collect_list("step_count")).collect()}
    assert got[1][0] == [] and len(got[1][1]) == 5
    assert got[2][1] == [] and len(got[2][0]) == 4
    assert got[3][1] == [0, 0, 0, 0, 0]
    assert job.minutes.filter("recording_id = 2 and step_count is not null").count() == 0


def test_reject_reasons_in_order(spark):
    no_acc = [d for d in GROUPED_DATASETS if not d.startswith("Accelerometer")]
    no_hr_t = [d for d in GROUPED_DATASETS if d != "Heart_rate/Ch_0/Data/t"]
    no_step_t = [d for d in GROUPED_DATASETS if d != "Step_count/Ch_0/Data/t"]
    headers = [
        header(1, "a.h5", error="bad superblock"),
        header(2, "b.h5", datasets=no_acc),
        header(3, "c.h5", datasets=no_hr_t),
        header(4, "d.h5"),
        header(5, "e.h5", datasets=no_step_t),
        header(6, "f.h5"),
        header(7, "g.h5"),
        header(8, "h.h5", datasets=[d for d in no_acc if not d.startswith("Step_count/Ch_0/Data/t")]),
        header(9, "i.txt"),
    ]
    mismatch = grouped_rows(4, GR1_ACC, GR1_HR, ())
    mismatch.append((4, "Heart_rate", 99, 1704070680.0 + 5, None, mismatch[0][5]))
    samples = (grouped_rows(3, GR1_ACC) + mismatch + grouped_rows(5, GR1_ACC)
               + grouped_rows(6, (), GR1_HR) + grouped_rows(7, (-1704070680, 10)))
    job = grouped_job(spark, headers, samples)
    got = dict(job.validation.select("recording_id", "reason").collect())
    assert got == {1: "decode_error", 2: "missing_acc", 3: "incomplete_hr", 4: "length_mismatch",
                   5: "incomplete_steps", 6: "empty_acc", 7: "span_too_long", 8: "missing_acc"}


def test_pin_kinds(spark):
    headers = [header(1, "x/a.h5", kind=None, text=None),
               header(2, "y/a.h5", kind="int64", text="12"),
               header(3, "c.h5", kind="float64", text="12.0"),
               header(4, "d.h5", kind="bytes", text="b'123'"),
               header(5, "z/a.h5", kind="array", text="[1 2]"),
               header(6, "f.h5", kind="str", text="a/b")]
    samples = sum((grouped_rows(i, GR1_ACC) for i in range(1, 7)), [])
    job = grouped_job(spark, headers, samples)
    got = {r.recording_id: (r.pwid, r.result, r.reason) for r in job.manifest.collect()}
    assert got[1][0] == got[2][0] == got[5][0] == "InvalidPIN"
    assert got[3][0] == "12.0" and got[4][0] == "b'123'"
    assert got[6] == ("a/b", "error", "bad_pin")
    # Recordings 1, 2 and 5 would all write the same InvalidPIN name.
    assert got[1][1:] == ("error", "duplicate_name")


def test_fl1_sparse_minutes(spark):
    rec, _, f = frames(spark, [header(1, "in/w.hdf5", layout="flat", text="D7")],
                       flat=flat_rows(1, FL1))
    job = FlatJob(rec, f)
    got = rows_of(job.minutes, ["minute", "heart_rate", "x", "y", "z", "step_count"])
    assert got == [(minute(0, 58), 70, 0.12, 2.67, 9.75, 2),
                   (minute(1, 1), 72, 0.38, -1.5, 9.75, 0)]
    m = job.manifest.collect()[0]
    assert (m.result, m.device_id, m.path) == ("success", "D7", "out/w.json")


def test_flat_rules(spark):
    headers = [header(1, "in/a.hdf5.hdf5", layout="flat", text=None),
               header(2, "in/b.hdf5", layout="flat", datasets=[]),
               header(3, "in/c.hdf5", layout="flat", datasets=["timestamps", "HR", "Steps", "X", "Y"]),
               header(4, "in/d.hdf5", layout="flat"),
               header(5, "in/e.HDF5", layout="flat"),
               header(6, "in/f.hdf5", layout="flat")]
    short = flat_rows(4, FL1[:2])
    short.append((4, 2, None, 1.0, 1.0, 1.0, 1.0, 1.0, short[0][8]))
    all_nan = [(6, 0, 1704070680.0, float("nan"), float("nan"), float("nan"), 1.0, 2.0,
                short[0][8])]
    rec, _, f = frames(spark, headers, flat=short + all_nan)
    job = FlatJob(rec, f)
    got = {r.recording_id: (r.result, r.device_id, r.path, r.reason) for r in job.manifest.collect()}
    assert got[1] == ("success", "unknown", "out/a.json.json", None)
    assert got[2][3] == "missing_dataset" and got[3][3] == "missing_dataset"
    assert got[4][3] == "length_mismatch"
    assert 5 not in got
    docs = {r.recording_id: r.data for r in job.documents.collect()}
    assert docs[1] == []
    nan_row = job.minutes.filter("recording_id = 6").first()
    assert nan_row.heart_rate is None and nan_row.x is None and nan_row.step_count == 0
