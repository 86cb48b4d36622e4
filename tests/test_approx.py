"""Approximate queries against exact answers, within their stated tolerance."""

import math
import os

import pytest
from pyspark.sql import functions as F

from pulsefold.plans import analytics, combined, grouped
from tests.conftest import data_root


@pytest.fixture(scope="module")
def sf():
    return os.path.join(data_root(), "sf0.01")


def within_rank(values, q, got, n):
    ordered = sorted(values)
    target = math.ceil(q * n)
    slack = max(1, 0.01 * n)
    positions = [i + 1 for i, v in enumerate(ordered) if v == got]
    return any(abs(p - target) <= slack for p in positions)


def test_heart_rate_percentiles(spark, sf):
    job = grouped.GroupedJob.from_folder(spark, sf)
    valid = {r.recording_id for r in job.valid.select("recording_id").collect()}
    vals = {}
    for r in job.samples.filter((F.col("sensor") == "Heart_rate") & F.col("t").isNotNull()
                                & ~F.isnan("t") & F.col("value").isNotNull()
                                & ~F.isnan("value")).select("recording_id", "value").collect():
        if r.recording_id in valid:
            vals.setdefault(r.recording_id, []).append(r.value)
    got = analytics.approx_heart_rate_percentiles(spark, sf).collect()
    assert {r.recording_id for r in got} == set(vals)
    for r in got:
        v = vals[r.recording_id]
        assert r.n == len(v)
        for q, x in ((0.05, r.p05), (0.5, r.p50), (0.95, r.p95)):
            assert within_rank(v, q, x, len(v))


def test_distinct_devices(spark, sf):
    m = grouped.GroupedJob.from_folder(spark, sf).minutes_with_pwid.filter("pwid != 'InvalidPIN'")
    exact = {r.day: r.n for r in m.groupBy(F.to_date("minute").alias("day")).agg(
        F.countDistinct("pwid").alias("n")).collect()}
    got = {r.day: r.approx_devices for r in analytics.approx_distinct_devices_per_day(spark, sf).collect()}
    assert set(got) == set(exact)
    for day, n in exact.items():
        assert abs(got[day] - n) <= 0.05 * n


def test_daily_step_quantiles(spark, sf):
    totals = {}
    for r in combined.daily_steps_all_layouts(spark, sf).collect():
        totals.setdefault(r.day, []).append(r.total_steps)
    for r in analytics.approx_daily_step_quantiles(spark, sf).collect():
        v = totals[r.day]
        assert r.n_devices == len(v)
        assert within_rank(v, 0.5, r.p50, len(v)) and within_rank(v, 0.9, r.p90, len(v))


def test_audit_sample(spark, sf):
    all_rows = {(r.recording_id, r.minute): tuple(r) for r in grouped.downsample_grouped(spark, sf).collect()}
    first = analytics.sample_minutes_audit(spark, sf).collect()
    again = analytics.sample_minutes_audit(spark, sf).collect()
    assert sorted(map(tuple, first)) == sorted(map(tuple, again))
    keys = [(r.recording_id, r.minute) for r in first]
    assert len(keys) == len(set(keys))
    assert all(all_rows[k] == tuple(r) for k, r in zip(keys, first))
    n = len(all_rows)
    assert abs(len(first) - 0.01 * n) <= 4 * math.sqrt(0.01 * n) + 1
