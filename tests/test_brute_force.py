"""Queries without a plain-SQL statement, checked against brute force in Python."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from pulsefold.operators.sequence import with_prev_max, with_prev_value, with_running_count
from pulsefold.plans import combined, grouped, reports
from tests.conftest import data_root


def test_blocked_helpers_match_sequential_scan(spark):
    # Made-up series: ids, positions and values with repeats, gaps and nulls.
    rows = []
    for sid in range(3):
        for pos in range(0, 60, 1 + sid):
            v = None if pos % 7 == 3 else float((pos * 37 + sid * 11) % 23)
            rows.append((sid, pos, v, pos % 5 == 0))
    df = spark.createDataFrame(rows, "sid int, pos long, v double, flag boolean")
    out = with_prev_max(df, ["sid"], "pos", "v", "pm", block=F.floor(F.col("pos") / 8))
    out = with_prev_value(out, ["sid"], "pos", "v", "pv", block=F.floor(F.col("pos") / 8))
    out = with_running_count(out, ["sid"], "pos", "flag", "rc", block=F.floor(F.col("pos") / 8))
    got = {(r.sid, r.pos): (r.pm, r.pv, r.rc) for r in out.collect()}
    for sid in range(3):
        series = sorted((p, v, f) for s, p, v, f in rows if s == sid)
        best, last, count = None, None, 0
        for p, v, f in series:
            count += int(f)
            assert got[(sid, p)] == (best, last, count)
            if v is not None:
                best = v if best is None else max(best, v)
                last = v


@pytest.fixture(scope="module")
def sf(spark):
    return os.path.join(data_root(), "sf0.01")


def test_heart_rate_gaps_match_scan(spark, sf):
    job = grouped.GroupedJob.from_folder(spark, sf)
    rows = job.minutes_keeping("has_hr_group").collect()
    got = sorted(tuple(r) for r in reports.heart_rate_gaps(spark, sf).collect())
    by_rec = {}
    for r in rows:
        if r.has_hr_group:
            by_rec.setdefault(r.recording_id, []).append((r.minute, r.heart_rate))
    want = []
    for rid, ms in by_rec.items():
        ms.sort()
        run = None
        for m, hr in ms + [(None, 0)]:
            if hr is None and run and m - run[1] == dt.timedelta(minutes=1):
                run[1] = m
                run[2] += 1
            else:
                if run:
                    want.append((rid, run[0], run[1], run[2]))
                run = [m, m, 1] if hr is None else None
    assert got == sorted(want)


def test_overlaps_and_chains_match_all_pairs(spark, sf):
    minutes = grouped.GroupedJob.from_folder(spark, sf).minutes_with_pwid
    ranges = {}
    for r in minutes.groupBy("recording_id", "pwid").agg(
            F.min("minute").alias("f"), F.max("minute").alias("l")).collect():
        if r.pwid != "InvalidPIN":
            ranges[r.recording_id] = (r.pwid, r.f, r.l)
    ids = sorted(ranges)
    want_pairs = set()
    parent = {i: i for i in ids}

    def find(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for i in ids:
        for j in ids:
            if i < j and ranges[i][0] == ranges[j][0]:
                (_, fa, la), (_, fb, lb) = ranges[i], ranges[j]
                start, end = max(fa, fb), min(la, lb)
                if start <= end:
                    want_pairs.add((i, j, int((end - start).total_seconds() // 60) + 1))
                gap = dt.timedelta(minutes=10)
                if fb <= la + gap and fa <= lb + gap:
                    parent[find(j)] = find(i)
    got_pairs = {(r.recording_a, r.recording_b, r.overlap_minutes)
                 for r in reports.overlapping_recordings(spark, sf).collect()}
    assert got_pairs == want_pairs
    chains = {r.recording_id: r.chain_id for r in reports.recording_chains(spark, sf).collect()}
    comp = {}
    for i in ids:
        comp.setdefault(find(i), []).append(i)
    want_chain = {i: min(members) for members in comp.values() for i in members}
    assert chains == want_chain


def test_top_devices_match_sort(spark, sf):
    daily = grouped.GroupedJob.from_folder(spark, sf).minutes_with_pwid.filter(
        F.col("pwid") != "InvalidPIN").groupBy(F.to_date("minute").alias("day"), "pwid").agg(
        F.sum("step_count").alias("t")).filter(F.col("t").isNotNull()).collect()
    per_day = {}
    for r in daily:
        per_day.setdefault(r.day, []).append((-r.t, r.pwid.encode("utf-8"), r.pwid, r.t))
    want = set()
    for day, items in per_day.items():
        for rank, (_, _, pwid, t) in enumerate(sorted(items)[:10], start=1):
            want.add((day, rank, pwid, t))
    got = {tuple(r) for r in reports.top_devices_by_steps(spark, sf).collect()}
    assert got == want


def test_document_json_round_trip(spark, sf):
    import json
    docs = {r.recording_id: r for r in grouped.grouped_documents(spark, sf).collect()}
    texts = combined.document_json(spark, sf).filter("layout = 'grouped'").collect()
    assert len(texts) == len(docs)
    for t in texts:
        parsed = json.loads(t.json)
        d = docs[t.recording_id]
        assert list(parsed) == ["pwid", "device", "metadata", "data"]
        assert parsed["pwid"] == d.pwid
        assert [tuple(x.values()) for x in parsed["data"]] == [tuple(x) for x in d.data]
