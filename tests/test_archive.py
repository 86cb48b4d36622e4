"""Documents read back from their files.  All documents here are made up for the tests."""

import datetime as dt
import os

from pulsefold.plans.archive import import_archive

GROUPED = ('{"pwid":"P 1\\u00e9","device":"Pixel Watch","data":['
           '{"timestamp":"2024-03-04T05:06:00Z","heart_rate":70,"step_count":null},'
           '{"timestamp":"2024-03-04T05:07:00Z","heart_rate":NaN,"step_count":3}]}')
FLAT = ('{\n  "deviceid": "",\n  "data": [{"timestamp": "2024-03-04T05:06:00Z", "heart_rate": null,\n'
        '  "acceleration": {"x": NaN, "y": -1.25, "z": null}, "step_count": 9007199254740993}]\n}')
FILES = {
    "out/a.json": GROUPED,
    "out/deep/_b.json": FLAT,  # names may start like hidden files
    ".c.json": GROUPED.replace("P 1", "P 2"),
    "out/no-records.json": '{"deviceid":"D","data":[]}',
    "out/cut.json": GROUPED[:len(GROUPED) // 2],
    "out/cut-late.json": GROUPED[:-1],
    "out/empty.json": "",
    "out/other.json": '{"result":"success"}',
    "out/text.json": "no document",
    "out/readme.txt": "not listed",
}


def write_files(root, files):
    for name, text in files.items():
        path = os.path.join(root, name)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", encoding="utf-8") as fh:
            fh.write(text)


def test_documents_become_minutes_and_damaged_ones_are_set_aside(spark, scratch):
    root, table = os.path.join(scratch, "archive"), os.path.join(scratch, "table")
    write_files(root, FILES)
    got = {(r.path, r.minute): tuple(r) for r in import_archive(spark, [root], table).collect()}
    first, second = dt.datetime(2024, 3, 4, 5, 6), dt.datetime(2024, 3, 4, 5, 7)
    none = (None, None, None)
    assert got == {
        (path, minute): (layout, path, minute, device, heart_rate, steps, *axes)
        for layout, path, minute, device, heart_rate, steps, axes in [
            ("grouped", "out/a.json", first, "P 1é", 70, None, none),
            ("grouped", "out/a.json", second, "P 1é", None, 3, none),
            ("grouped", ".c.json", first, "P 2é", 70, None, none),
            ("grouped", ".c.json", second, "P 2é", None, 3, none),
            ("flat", "out/deep/_b.json", first, "", None, 9007199254740993, (None, -1.25, None))]}
    damaged = [r.path for r in spark.read.parquet(f"{table}/quarantine").collect()]
    assert sorted(damaged) == sorted(f"out/{name}.json" for name in ("cut", "cut-late", "empty", "other", "text"))


def test_several_archives_and_an_empty_one(spark, scratch):
    roots = [os.path.join(scratch, name) for name in ("one", "two", "none")]
    for root in roots[:2]:
        write_files(root, {"out/a.json": GROUPED})
    os.makedirs(roots[2])
    assert import_archive(spark, roots).count() == 4
    assert import_archive(spark, roots[2:]).count() == 0
