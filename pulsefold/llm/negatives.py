"""Hard negatives for contrastive training: rows of other labels that score close to an anchor's positives."""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pulsefold.llm.common import stored

CHUNK = 1 << 16    # anchors sent to all tasks at once: 32 MB at 64 dimensions
TILE = 256         # anchors compared at a time with one batch of rows
SEGMENTS = (32, 8)  # dimensions per segment, coarse to fine
LARGEST = (1 << 63) - 1


def matrix(vectors: pd.Series) -> np.ndarray:
    """Vectors as whole-numbered rows; those shorter than the longest end in zeros, which add nothing to a score."""
    width = max(map(len, vectors), default=0)
    if any(len(v) < width for v in vectors):
        vectors = vectors.map(lambda v: np.pad(v, (0, width - len(v))))
    return np.floor(np.array(vectors.to_list(), np.float64).reshape(len(vectors), width))


def products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of whole-numbered rows, held at the range of a long."""
    width = min(a.shape[1], b.shape[1])
    a, b = a[:, :width], b[:, :width]
    if width * np.abs(a).max(initial=0) * np.abs(b).max(initial=0) < 2 ** 53:
        return (a @ b.T).astype(np.int64)
    whole = np.frompyfunc(int, 1, 1)
    return np.clip(whole(a).dot(whole(b).T), -LARGEST, LARGEST).astype(np.int64)


class Summary:
    """Means and deviations of each vector's segments, at every level of refinement."""

    def __init__(self, vectors: np.ndarray, width: int):
        self.vectors, self.levels = vectors, []
        for size in SEGMENTS:
            count = -(-width // size)
            padded = np.zeros((len(vectors), count * size))
            padded[:, :min(width, vectors.shape[1])] = vectors[:, :width]
            parts = padded.reshape(len(vectors), count, size)
            self.levels.append((parts.mean(2) * size ** 0.5, parts.std(2) * size ** 0.5))

    def take(self, rows: np.ndarray | slice) -> Summary:
        part = object.__new__(Summary)
        part.vectors, part.levels = self.vectors[rows], [(m[rows], d[rows]) for m, d in self.levels]
        return part


def possible(anchors: Summary, rows: Summary, least: np.ndarray, most: np.ndarray) -> np.ndarray:
    """Rows that may score between ``least`` and ``most`` with one of the anchors.

    Within a segment, a product differs from that of the means by no more than
    the product of the deviations.  Each level looks at what the coarser one left.
    """
    left = np.arange(len(rows.vectors))
    for level in range(len(SEGMENTS)):
        (mean, spread), (means, spreads) = anchors.levels[level], rows.levels[level]
        middle, reach = mean @ means[left].T, spread @ spreads[left].T
        reach += 1 + 1e-9 * (np.abs(middle) + reach)  # rounding never drops a row
        left = left[((middle + reach >= least[:, None]) & (middle - reach <= most[:, None])).any(axis=0)]
    return left


def best(line: np.ndarray, score: np.ndarray, partner: np.ndarray, k: int) -> tuple[np.ndarray, ...]:
    """The ``k`` highest scores of each line, in order, ties by smaller partner."""
    order = np.lexsort((partner, -score, line))
    line = line[order]
    kept = np.arange(len(line)) - np.searchsorted(line, line) < k
    return line[kept], score[order[kept]], partner[order[kept]]


class Search:
    """Finds, for every wish, the ``k`` highest scores within its limits among the rows of a task.

    ``anchors`` has the columns key, label and vector.  ``wishes`` names each wish's
    anchor by line, with its positive (if any) and the least and most that a score may be.
    Partners share the anchor's label if ``alike`` is set, and have another one if not.
    """

    def __init__(self, anchors: pd.DataFrame, wishes: pd.DataFrame, alike: bool, k: int):
        self.anchors, self.wishes, self.alike, self.k = anchors, wishes.sort_values("anchor", ignore_index=True), alike, k

    def __call__(self, batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        vectors = matrix(self.anchors["vector"])
        anchors = Summary(vectors, vectors.shape[1])
        key, label = self.anchors["key"].to_numpy(), self.anchors["label"].to_numpy()
        owner, least, most = (self.wishes[c].to_numpy() for c in ("anchor", "least", "most"))
        floor = least.copy()  # rises to the k-th best score found so far
        tiles = range(0, len(vectors), TILE)
        found = [tuple(np.zeros(0, np.int64) for _ in range(3)) for _ in tiles]
        for batch in batches:
            ids, labels = batch["vec_id"].to_numpy(), batch["label"].to_numpy()
            rows = Summary(matrix(batch["vector"]), vectors.shape[1])
            for tile, at in enumerate(tiles):
                part = slice(at, at + TILE)
                own = slice(*np.searchsorted(owner, [at, at + TILE]))
                line = owner[own] - at
                kin = np.flatnonzero(np.isin(labels, label[part])) if self.alike else np.arange(len(ids))
                near = anchors.take(part).take(line)
                kin = kin[possible(near, rows.take(kin), floor[own], most[own])]
                if not len(kin) or not len(line):
                    continue
                scores = products(vectors[part], rows.vectors[kin])
                partner = ((label[part, None] == labels[kin]) == self.alike) & (key[part, None] != ids[kin])
                scores, partner = scores[line], partner[line]
                fit = partner & (scores >= floor[own, None]) & (scores <= most[own, None])
                if fit.sum() > 4 * self.k * len(line) and len(kin) > self.k:
                    bar = np.partition(np.where(fit, scores, -LARGEST - 1), -self.k, axis=1)[:, -self.k]
                    fit &= scores >= bar[:, None]
                wish, row = np.nonzero(fit)
                wish, score, _ = found[tile] = best(*map(np.concatenate, zip(
                    found[tile], (wish, scores[wish, row], ids[kin[row]]))), self.k)
                full = np.flatnonzero(np.bincount(wish, minlength=len(line)) == self.k)
                floor[own.start + full] = score[np.searchsorted(wish, full, "right") - 1]
        for at, (wish, score, partner) in zip(tiles, found):
            of = self.wishes.iloc[np.searchsorted(owner, at) + wish]
            yield pd.DataFrame({"anchor_id": key[of["anchor"]], "positive_id": of["positive"].to_numpy(),
                                "positive_score": of["positive_score"].to_numpy(), "id": partner, "score": score})


FOUND = "anchor_id long, positive_id long, positive_score long, id long, score long"


def _top(rows: DataFrame, search: Search) -> DataFrame:
    """The best partners of each wish over all tasks, of which each hands on its own best."""
    order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("score"), "id")
    found = rows.select("vec_id", "label", "vector").mapInPandas(search, FOUND)
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= search.k)


def hard_negatives(vectors: DataFrame, anchor: Column, positives: int = 5, negatives: int = 10,
                   low: int = 30, high: int = 90) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score) for the rows that ``anchor`` selects.

    ``vectors`` holds vec_id, label and embedding.  A component x counts as
    floor(256 * x) and a score is the integer inner product.  An anchor's positives
    are its best rows of the same label; for each, the best rows of other labels whose scores lie
    between ``low`` and ``high`` percent of the positive's are its negatives.  Ties go to
    the smaller vec_id.  Rows with a null in any column, or a component that is null, NaN or
    infinite, take no part.  Rows that repeat a vec_id count each as partners, and the
    least of them as the anchor.

    Every row is compared with every anchor, in blocks: anchors go to the tasks
    65,536 at a time, and each task hands on only its best rows.
    """
    scaled = F.transform("embedding", lambda x: x.cast("double") * 256)
    finite = F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))  # NaN is above infinity
    rows = stored(vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("embedding").isNotNull())
                  .select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"),
                          scaled.alias("vector"), anchor.alias("is_anchor")).where(finite))
    anchors = stored(rows.where("is_anchor").groupBy(F.col("vec_id").alias("key"))
                     .agg(F.min(F.struct("label", "vector")).alias("own")).select("key", "own.*"))
    chunks = -(-anchors.count() // CHUNK) or 1
    results = []
    for chunk in range(chunks):
        own = (anchors.where(F.pmod(F.xxhash64("key"), F.lit(chunks)) == chunk).toPandas()
               .sort_values(["label", "key"], ignore_index=True))
        each = pd.DataFrame({"anchor": np.arange(len(own)), "positive": 0, "positive_score": 0,
                             "least": -LARGEST - 1, "most": LARGEST})
        near = _top(rows, Search(own, each, True, positives)).toPandas()
        scores = [int(s) for s in near["score"]]
        pairs = pd.DataFrame({"anchor": pd.Index(own["key"]).get_indexer(near["anchor_id"]), "positive": near["id"],
                              "positive_score": near["score"], "least": [-(-low * s // 100) for s in scores],
                              "most": [high * s // 100 for s in scores]}).astype("int64")
        results.append(stored(_top(rows, Search(own, pairs, False, negatives))))
    return functools.reduce(DataFrame.unionAll, results).select(
        "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score",
        F.col("score").alias("negative_score"))
