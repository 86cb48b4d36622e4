"""Reports per watch on made-up recordings with a known answer."""

import math
import os

import numpy as np
import pytest

from pulsefold.plans import watches
from tests.conftest import data_root
from tests.fixtures import BASE, grouped_rows, header, write_folder

HOUR = 3600


def test_rhythm_of_a_known_wave(spark, scratch):
    # Made-up watches: one whose heart rate follows a wave, one that never changes, one worn for half a day.
    start = -BASE % (24 * HOUR)  # midnight
    wave = [(start + m * 60, 70 + 12 * math.cos(2 * math.pi * (m / 60 - 15.5) / 24)) for m in range(0, 48 * 60, 7)]
    watches_of = {"P1": wave, "P2": [(t, 60.0) for t, _ in wave], "P3": wave[:100]}
    headers = [header(i, f"a/{p}.h5", text=p) for i, p in enumerate(watches_of)]
    rows = [r for i, hr in enumerate(watches_of.values()) for r in grouped_rows(i, [hr[0][0], hr[-1][0]], hr)]
    folder = write_folder(spark, os.path.join(scratch, "in"), headers, rows)
    found = {r.pwid: r for r in watches.heart_rate_rhythm(spark, folder).collect()}
    assert found.keys() == {"P1", "P2"}
    assert found["P1"].level == pytest.approx(70, abs=0.1) and found["P1"].amplitude == pytest.approx(12, abs=0.1)
    assert found["P1"].peak_hour == pytest.approx(15.5, abs=0.05) and found["P1"].r_squared > 0.99
    assert tuple(found["P2"])[1:] == (len(wave), 60.0, 0.0, None, None)


def test_rhythm_against_a_least_squares_solver(spark):
    folder = os.path.join(data_root(), "sf0.001")
    minutes = {}
    for r in watches.merge_watch_timelines(spark, folder).filter("heart_rate is not null").selectExpr(
            "pwid", "unix_seconds(minute) % 86400 / 3600 as h", "heart_rate").collect():
        minutes.setdefault(r.pwid, []).append((float(r.h), r.heart_rate))
    whole = {p: np.array(m) for p, m in minutes.items() if len({int(h) for h, _ in m}) == 24}
    found = {r.pwid: r for r in watches.heart_rate_rhythm(spark, folder).collect()}
    assert found.keys() == whole.keys() and found
    for pwid, m in whole.items():
        angle, y = m[:, 0] * np.pi / 12, m[:, 1]
        x = np.column_stack([np.ones(len(y)), np.cos(angle), np.sin(angle)])
        (level, b, d), *_ = np.linalg.lstsq(x, y, rcond=None)
        r = found[pwid]
        assert (r.minutes, r.level, r.amplitude) == (len(y), pytest.approx(level), pytest.approx(math.hypot(b, d)))
        assert math.cos(r.peak_hour * math.pi / 12) == pytest.approx(b / math.hypot(b, d), abs=1e-6)
        assert r.r_squared == pytest.approx(1 - np.sum((y - x @ [level, b, d]) ** 2) / np.sum((y - y.mean()) ** 2))


def test_rest_across_midnight_belongs_to_the_day_it_starts_on(spark, scratch):
    start = -BASE % (24 * HOUR) - 20 * 60  # 23:40
    hr = [(start + m * 60, 50.0 if 5 <= m < 35 else 80.0) for m in range(60)]  # lowest from 23:45 to 00:14
    folder = write_folder(spark, os.path.join(scratch, "in"), [header(1, "a/x.h5")], grouped_rows(1, [start, start + 59 * 60], hr))
    found = sorted(watches.resting_heart_rate(spark, folder).collect())
    assert [(str(r.day), r.resting_heart_rate, str(r.window_start)[11:16], r.n_windows) for r in found] == [
        ("2024-01-01", 50.0, "23:45", 20), ("2024-01-02", 65.0, "00:00", 11)]
