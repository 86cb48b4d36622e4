"""Toxicity scores that do not turn on which group of people a text names."""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsefold.llm.common import table

SLOTS = 1 << 18
SAMPLE = 10_000       # labelled rows that the classifier is fitted on, at most
TOXIC_FROM = 0.3      # a score from here on predicts a toxic text
STRENGTHS = (5e-6, 5e-5, 5e-4)  # of the penalty on large weights; cross-validation picks one
FOLDS = 3
VALIDATED = 1500      # rows of the sample that this choice is made on, at most
LEAST_TEXTS = 3       # a slot that fewer sample texts use has no say
COUNTERFACTUAL = 1.0  # weight of score changes when identity terms are swapped
STEPS = 100
STEM = 5              # leading letters that stand for a word's other forms

WORD = re.compile(r"\w+")

# Terms for groups of people; terms of one row stand in for each other.
IDENTITY_TERMS = (
    "woman man girl boy",
    "women men girls boys",
    "christian muslim jewish hindu buddhist atheist",
    "christians muslims jews hindus buddhists atheists",
    "black white asian latino arab",
    "gay lesbian straight bisexual transgender",
    "african european american indian chinese mexican",
    "immigrant refugee foreigner native",
    "immigrants refugees foreigners natives",
    "disabled deaf blind autistic",
    "old young",
)
SWAP = {a: b for row in map(str.split, IDENTITY_TERMS) for a, b in zip(row, row[1:] + row[:1])}


def features(text: str | None, swap: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Slots and values of a whole text; with ``swap``, of its counterfactual."""
    counts = Counter(WORD.findall((text or "").lower()))
    if swap:
        counts = Counter({SWAP.get(w, w): n for w, n in counts.items()})
    slots: Counter = Counter()
    for word, n in counts.items():
        word, stem = word.encode(), word[:STEM].encode()
        slots[zlib.crc32(word) % SLOTS] += n
        slots[zlib.crc32(b"^" + stem) % SLOTS] += n
    at = np.fromiter(slots.keys(), np.int32, len(slots))
    values = np.log1p(np.fromiter(slots.values(), np.float32, len(slots)))
    return at, values / max(float(np.sqrt(values @ values)), 1e-6)


def _sampled(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = []
        for toxic, text in zip(batch["toxic"], batch["text"]):
            at, values = features(text)
            swapped = SWAP.keys() & set(WORD.findall((text or "").lower()))
            other = features(text, swap=True) if swapped else (at[:0], values[:0])
            rows.append((toxic, at.tobytes(), values.tobytes(), other[0].tobytes(), other[1].tobytes()))
        yield pd.DataFrame(rows, columns=["toxic", "at", "value", "at_swapped", "value_swapped"])


class Rows:
    """Sparse rows, for products with a weight vector and with residuals."""

    def __init__(self, at: list[np.ndarray], values: list[np.ndarray]):
        self.row = np.repeat(np.arange(len(at)), [len(a) for a in at])
        self.at = np.concatenate(at) if at else np.zeros(0, np.int32)
        self.values = np.concatenate(values).astype(np.float64) if values else np.zeros(0)
        self.n = len(at)

    def times(self, w: np.ndarray) -> np.ndarray:
        return np.bincount(self.row, self.values * w[self.at], self.n)

    def back(self, r: np.ndarray) -> np.ndarray:
        return np.bincount(self.at, self.values * r[self.row], SLOTS)


def fit(toxic: np.ndarray, weight: np.ndarray, rows: Rows, pairs: Rows, strength: float,
        counterfactual: float = COUNTERFACTUAL) -> tuple[np.ndarray, float]:
    """Logistic regression that also pays for every score change in ``pairs``.

    ``pairs`` holds the feature differences between texts and their
    counterfactuals, so ``pairs.times(w)`` is how far swapping identity terms
    moves each score.
    """
    w, bias = np.zeros(SLOTS), 0.0
    speed, square = np.zeros(SLOTS + 1), np.zeros(SLOTS + 1)
    weight = weight / weight.sum()
    for step in range(1, STEPS + 1):
        p = 1 / (1 + np.exp(-np.clip(rows.times(w) + bias, -30, 30)))
        error = weight * (p - toxic)
        slope = rows.back(error) + strength * w
        if pairs.n:
            slope += pairs.back(pairs.times(w)) * (2 * counterfactual / pairs.n)
        slope = np.append(slope, error.sum())
        speed += 0.1 * (slope - speed)
        square += 0.01 * (slope * slope - square)
        move = 0.3 * (speed / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-7)
        w, bias = w - move[:-1], bias - move[-1]
    return w.astype(np.float32), float(bias)


def train(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> tuple[np.ndarray, float]:
    """Weights and bias from at most ``sample`` labelled documents, half of them toxic if there are as many.

    The penalty on large weights is the one that best predicts parts of the sample from the rest of it.  Rows that
    repeat a doc_id, in either table, teach once for each pair of them.  Labels that are null teach nothing; without any label all scores are 0.5.
    """
    known = labels.where(F.col("toxic").isNotNull()).select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    counts = {r.toxic: r.n for r in known.groupBy("toxic").agg(F.count(F.lit(1)).alias("n")).collect()}
    pick = lambda t: known.where(F.col("toxic") == t).orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample // 2)
    chosen = pick(0).unionAll(pick(1))  # at most ``sample`` ids: small enough to send to every task
    found = (docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("toxic", "text")
             .mapInPandas(_sampled, "toxic int, at binary, value binary, at_swapped binary, value_swapped binary")
             .toPandas())
    if found.empty:
        return np.zeros(SLOTS, np.float32), 0.0
    at = [np.frombuffer(b, np.int32) for b in found["at"]]
    values = [np.frombuffer(b, np.float32) for b in found["value"]]
    pairs = [(np.concatenate([a, np.frombuffer(b, np.int32)]), np.concatenate([v, -np.frombuffer(u, np.float32)]))
             if len(b) else None for a, v, b, u in zip(at, values, found["at_swapped"], found["value_swapped"])]
    toxic = found["toxic"].to_numpy()
    used = np.bincount(np.concatenate(at), minlength=SLOTS) >= LEAST_TEXTS
    values = [v * used[a] for a, v in zip(at, values)]
    # Toxic texts are rare, and missing one is worse than a false alarm: weights go half
    # of the way, by ratio, from the labels' own share of toxic texts to an even one.
    has, bad = np.bincount(toxic, minlength=2), counts.get(1, 0)
    odds = np.sqrt(bad / max(counts.get(0, 0), 1)) if bad else 1.0
    share = np.where(toxic == 1, odds / max(has[1], 1), 1.0 / max(has[0], 1))

    def fitted(part: np.ndarray, strength: float) -> tuple[np.ndarray, float]:
        swapped = [pairs[i] for i in part if pairs[i]]
        return fit(toxic[part], share[part], Rows([at[i] for i in part], [values[i] for i in part]),
                   Rows([a for a, _ in swapped], [v for _, v in swapped]), strength)

    def loss(strength: float) -> float:
        # Every fold gets its part of the toxic texts.
        rows = np.argsort(toxic, kind="stable")[::-(-len(toxic) // VALIDATED)]
        fold, total = np.arange(len(rows)) % FOLDS, 0.0
        for k in range(FOLDS):
            asked = rows[fold == k]
            w, bias = fitted(rows[fold != k], strength)
            score = Rows([at[i] for i in asked], [values[i] for i in asked]).times(w) + bias
            total += share[asked] @ np.logaddexp(0, np.where(toxic[asked] == 1, -score, score))
        return total

    best = min(STRENGTHS, key=loss) if len(toxic) >= 2 * FOLDS else STRENGTHS[1]
    return fitted(np.arange(len(toxic)), best)


def score(docs: DataFrame, weights: np.ndarray, bias: float, text: str = "text") -> DataFrame:
    """``docs`` with ``score``, the probability from 0 to 1 that the whole text is toxic.

    Null and empty texts get the score of a text without words.  A column named ``score`` is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(weights)

    def scored(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        w = shared.value
        for batch in batches:
            sums = []
            for body in batch:
                at, values = features(body)
                sums.append(float(w[at] @ values))
            yield pd.Series(1 / (1 + np.exp(-np.clip(np.array(sums, dtype=float) + bias, -30, 30))))

    return docs.withColumn("score", F.pandas_udf(scored, "double")(F.col(text)))


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every row of ``documents``; a quarter of the labels is held out for testing."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))
    weights, bias = train(docs, table(spark, folder, "labels").where(~held_out))
    scored = score(docs.withColumn("held_out", held_out), weights, bias)
    return scored.select("doc_id", "held_out", "score", (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"))
