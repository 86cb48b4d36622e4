"""Hard negatives against a brute-force search over small made-up vectors."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from pulsefold.llm import negatives

SCHEMA = "vec_id long, embedding array<float>, label int, score string"


def brute_force(rows, positives, count):
    """Every anchor's negatives by sorting all rows."""
    rows = [(i, [math.floor(256 * float(np.float32(x))) for x in v], l) for i, v, l, _ in rows
            if v is not None and l is not None and all(x is not None and math.isfinite(x) for x in v)]
    found = set()
    for key, vector, label in rows:
        if key % 10:
            continue
        scores = sorted((-sum(a * b for a, b in zip(vector, v)), i, l) for i, v, l in rows if i != key)
        for p, positive, _ in [s for s in scores if s[2] == label][:positives]:
            fit = [s for s in scores if s[2] != label and 30 * -p <= 100 * -s[0] <= 90 * -p]
            found |= {(key, positive, rank, i, -p, -s) for rank, (s, i, _) in enumerate(fit[:count], 1)}
    return found


@pytest.mark.parametrize("chunk", [1 << 16, 15])
def test_negatives_against_brute_force(spark, monkeypatch, chunk):
    monkeypatch.setattr(negatives, "CHUNK", chunk)
    rng = random.Random(2)
    centre = [[rng.gauss(0, 1) for _ in range(20)] for _ in range(4)]
    rows = [(i, [c + rng.gauss(0, .6) for c in centre[i % 4]], i % 4 if i % 7 else 1, "x") for i in range(300)]
    rows += [(300 + i, rows[i % 3][1], i % 3, None) for i in range(40)]  # copies, so that scores tie
    rows += [(400, None, 1, None), (410, [1.0, None], 1, None), (420, [float("nan")] * 20, 1, None), (430, [1.0] * 20, None, None),
             (440, [float("inf")] * 20, 2, None), (450, [], 2, None), (460, [2.0] * 7, 2, None), (470, [0.0] * 20, 9, None)]
    df = spark.createDataFrame(rows, SCHEMA).repartition(4)
    found = {tuple(r) for r in negatives.hard_negatives(df, F.col("vec_id") % 10 == 0).collect()}
    assert found == brute_force(rows, 5, 10)


def test_segment_bounds_keep_every_possible_row():
    rng = np.random.default_rng(4)
    smooth = np.floor(np.repeat(rng.normal(0, 99, (400, 8)), 8, axis=1) + rng.normal(0, 3, (400, 64)))
    anchors, rows = (negatives.Summary(smooth[part], 64) for part in (slice(0, 5), slice(5, None)))
    scores = smooth[:5] @ smooth[5:].T
    least, most = np.quantile(scores, .98, axis=1), np.quantile(scores, .99, axis=1)
    left = negatives.possible(anchors, rows, least, most)
    assert set(np.flatnonzero(((scores >= least[:, None]) & (scores <= most[:, None])).any(axis=0))) <= set(left)
    assert len(left) < 100  # most rows never reach the exact scores


def test_scores_past_53_bits_are_exact():
    a = np.array([[2.0 ** 40, 3.0]])
    assert negatives.products(a, np.array([[2.0 ** 20, 1.0]])).tolist() == [[2 ** 60 + 3]]
    assert negatives.products(a, np.array([[2.0 ** 40, 1.0]])).tolist() == [[2 ** 63 - 1]]


def test_no_vectors(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert negatives.hard_negatives(none, F.col("vec_id") % 10 == 0).count() == 0
