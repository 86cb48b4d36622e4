"""Small hand-built recordings for exact tests.

All ids, pins, paths and times below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from pulsefold import schemas

BASE = 1704070680.0  # 2024-01-01T00:58:00Z
UPLOAD = dt.datetime(2024, 1, 2, 0, 0, 0)

GROUPED_DATASETS = [
    "Accelerometer/Ch_0/Data/t", "Heart_rate/Ch_0/Data/t", "Heart_rate/Ch_0/Data/heart_rate",
    "Step_count/Ch_0/Data/t", "Step_count/Ch_0/Data/steps",
]
GROUPS = ["Accelerometer", "Heart_rate", "Step_count"]
NAN = float("nan")


def header(rid, path, layout="grouped", kind="str", text="P001", groups=None,
           datasets=None, uploaded=UPLOAD, error=None):
    if layout == "grouped":
        groups = GROUPS if groups is None else groups
        datasets = GROUPED_DATASETS if datasets is None else datasets
    else:
        datasets = ["timestamps", "HR", "Steps", "X", "Y", "Z"] if datasets is None else datasets
    return (rid, path, layout, "root", kind, text, groups, datasets, 100, uploaded, error)


def grouped_rows(rid, acc=(), hr=(), steps=(), synced=UPLOAD):
    rows = []
    for sensor, samples in (("Accelerometer", [(t, 1.0) for t in acc]),
                            ("Heart_rate", list(hr)),
                            ("Step_count", [(t, float(i)) for i, t in enumerate(steps)])):
        for pos, (t, v) in enumerate(samples):
            rows.append((rid, sensor, pos, None if t is None else BASE + t, v, synced))
    return rows


GR1_ACC = (250, 5, 61.5)
GR1_HR = ((-10, 200.0), (0, 70.0), (59.999, 71.0), (60, 71.0), (90, 72.0), (180, NAN),
          (200, 80.0), (299, 65.0), (300, 99.0))
GR1_STEPS = (-1, 10, 10, 20, 130, 305)

FL1 = [  # t, HR, Steps, X, Y, Z
    (180, 71.0, NAN, 0.25, -1.0, 9.5),
    (0, 70.0, 1.5, 0.125, 2.675, 9.75),
    (30, 71.0, 1.25, 0.125, 2.675, NAN),
    (239.5, 72.0, NAN, 0.5, -2.0, 10.0),
    (NAN, 99.0, 9.0, 9.0, 9.0, 9.0),
]


def flat_rows(rid, samples, synced=UPLOAD):
    return [(rid, pos, BASE + t, hr, st, x, y, z, synced)
            for pos, (t, hr, st, x, y, z) in enumerate(samples)]


def frames(spark, headers, grouped=(), flat=()):
    return (spark.createDataFrame(list(headers), schemas.RECORDINGS),
            spark.createDataFrame(list(grouped), schemas.GROUPED_SAMPLES),
            spark.createDataFrame(list(flat), schemas.FLAT_SAMPLES))


def write_folder(spark, folder, headers, grouped=(), flat=(), landing=()):
    rec, g, f = frames(spark, headers, grouped, flat)
    rec.write.parquet(f"{folder}/recordings.parquet")
    g.write.parquet(f"{folder}/grouped_samples.parquet")
    f.write.parquet(f"{folder}/flat_samples.parquet")
    spark.createDataFrame(list(landing), schemas.LANDING_FILES).write.parquet(
        f"{folder}/landing_files.parquet")
    return folder
