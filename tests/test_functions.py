"""Column functions on edge values."""

import datetime as dt
import math

from pyspark.sql import functions as F

from pulsefold.functions import (
    file_stem, hour_label, hour_stamp, iso_minute, minute_of, path_identity, round_2dp,
    round_to_long, truncate_to_long,
)


def test_minute_floor_is_exact(spark):
    df = spark.createDataFrame([(v,) for v in (60.0, 59.9999999, 0.0, -0.5, float("nan"), None)],
                               "t double")
    got = [r[0] for r in df.select(minute_of(F.col("t"))).collect()]
    epoch = dt.datetime(1970, 1, 1)
    assert got == [epoch + dt.timedelta(minutes=1), epoch, epoch,
                   epoch - dt.timedelta(minutes=1), None, None]


def test_rounding_rules(spark):
    df = spark.createDataFrame([(70.5, 2.675, 2.75), (71.5, -0.001, -2.75),
                                (float("nan"), float("inf"), None)], "a double, b double, c double")
    got = df.select(round_to_long(F.col("a")), round_2dp(F.col("b")),
                    truncate_to_long(F.col("c"))).collect()
    assert tuple(got[0]) == (70, 2.67, 2)
    assert got[1][0] == 72 and got[1][1] == 0.0 and math.copysign(1, got[1][1]) == 1.0
    assert got[1][2] == -2
    assert tuple(got[2]) == (None, None, None)


def test_labels(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 1, 1, 0, 58),)], "m timestamp")
    r = df.select(iso_minute(F.col("m")), hour_label(F.col("m")), hour_stamp(F.col("m"))).first()
    assert tuple(r) == ("2024-01-01T00:58:00Z", "2024-01-01T00:00:00Z", "20240101-000000")


def test_path_identity_cases(spark):
    # Made-up storage paths.
    paths = ["bucket/ab/u1/ds/site:grp:42/rec.h5", "ab/u1/ds/42/rec.v2.h5",
             "/u1/ds/42/rec.h5", "ds/rec.h5", "  x/ab/u1/ds/s:g:42/r.v2.h5\n"]
    df = spark.createDataFrame([(p,) for p in paths], "path string")
    run_ts = F.to_timestamp(F.lit("2024-01-02 03:04:05"))
    got = [tuple(r[0]) for r in df.select(path_identity(F.col("path"), run_ts)).collect()]
    assert got == [("42", "ab-u1-site-grp-42_rec.json"), ("42", "ab-u1-42_rec.v2.json"),
                   ("42", "-u1-42_rec.json"), ("InvalidPINfolder", "20240102_030405_rec.json"),
                   ("42", "ab-u1-s-g-42_r.v2.json")]


def test_stem_keeps_leading_dots(spark):
    df = spark.createDataFrame([(n,) for n in (".hidden", "..a", "a.", "a.b.c", "...")], "n string")
    assert [r[0] for r in df.select(file_stem(F.col("n"))).collect()] == [
        ".hidden", "..a", "a", "a.b", "..."]


def test_sample_minute_buckets_against_python(spark, sf001):
    import datetime as dt
    import math as m

    from pulsefold.plans.grouped import sample_minute_buckets

    epoch = dt.datetime(1970, 1, 1)
    rows = sample_minute_buckets(spark, sf001).select("sample_time", "minute").collect()
    raw = spark.read.parquet(f"{sf001}/grouped_samples.parquet").select("t").collect()
    assert len(rows) == len(raw)
    ts = sorted((r.t for r in raw if r.t is not None and not m.isnan(r.t)))
    got = sorted((r.sample_time, r.minute) for r in rows if r.sample_time is not None)
    assert len(got) == len(ts)
    for t, (sample_time, minute) in zip(ts, got):
        assert abs((sample_time - epoch).total_seconds() - t) <= 1e-6 + 1e-9 * abs(t)
        assert minute == epoch + dt.timedelta(minutes=m.floor(t / 60))


def test_distant_times_keep_a_minute(spark):
    """A clock in milliseconds must not make its samples vanish."""
    from pulsefold.functions.time import minute_of
    t = spark.createDataFrame([(1.7e12,), (1e300,), (-1e300,), (float("inf"),), (float("nan"),), (None,)], "t double")
    seen = [r[0] for r in t.select(F.unix_seconds(minute_of(F.col("t")))).collect()]
    assert seen[0] == 1.7e12 // 60 * 60 and None not in seen[:4] and seen[4:] == [None, None]
