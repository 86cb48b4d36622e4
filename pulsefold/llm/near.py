"""Near-duplicate documents: word shingles joined by their Jaccard similarity."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from math import ceil, log2

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pulsefold.llm.common import marked, stored, table
from pulsefold.llm.graph import components
from pulsefold.llm.shingles import shingle_hashes

# Two documents link when 100 * shared >= 75 * all shingles.  With sets of sizes n and m
# that takes 3 / 7 * (n + m) shared shingles, and m is between 3 / 4 n and 4 / 3 n.
#
# Each document shows the HEAD of its shingles that hash lowest.  What two linked
# documents share is spread over both heads: at least HEAD - 1/4 of either's shingles lie in
# both, for any HEAD from a quarter up (3/4 - (1 - HEAD), at the least m).
HEAD = 0.35
BLOCK = 2048  # documents that one search compares
HEADS = "doc_id long, n long, sum long, mix long, head array<long>"


def _heads(batches: Iterator[pd.DataFrame], part: float = HEAD) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = []
        for key, text in zip(batch["doc_id"], batch["text"]):
            found = np.unique(shingle_hashes(text))
            n = len(found)
            head = found[:ceil(part * n)]
            rows.append((key, n, int(found.sum(dtype=np.uint64).view(np.int64)),
                         int(np.bitwise_xor.reduce(found * found | np.uint64(1)).view(np.int64)) if n else 0,
                         (head >> np.uint64(16)).view(np.int64)))  # 48 bits tell tokens apart well enough for candidates
        yield pd.DataFrame(rows, columns=["doc_id", "n", "sum", "mix", "head"])


def divide_skip(sets: list[np.ndarray]) -> list[tuple[int, int]]:
    """Links that connect all sets with a Jaccard similarity of 0.75 or more, none twice over.

    Sets come in order of size, each searching those before it for sets that
    hold at least T of its shingles.  The longest inverted lists are left out
    of the merge: a set found in T - L short lists is then looked up in the L
    long ones.  Sets known to be connected are not looked up again.
    """
    order = sorted(range(len(sets)), key=lambda i: len(sets[i]))
    sizes = np.array([len(sets[i]) for i in order])
    owner = np.repeat(np.arange(len(order)), sizes)
    tokens = np.concatenate([sets[i] for i in order]) if order else np.zeros(0, np.uint64)
    by_token = np.argsort(tokens, kind="stable")  # within a list, owners ascend
    _, first, place, count = np.unique(tokens[by_token], return_index=True, return_inverse=True, return_counts=True)
    list_of = np.empty(len(tokens), np.int64)
    list_of[by_token] = place
    postings, bounds = owner[by_token], np.append(0, np.cumsum(sizes))
    group, links = np.arange(len(order)), []
    for x in range(1, len(order)):
        need = -(-3 * int(sizes[x]) // 4)
        lists = list_of[bounds[x]:bounds[x + 1]]
        lists = lists[np.argsort(count[lists], kind="stable")]
        longest = int(count[lists[-1]]) if len(lists) else 0
        if longest < 2:
            continue
        skip = min(need - 1, int(need / (0.01 * log2(longest) + 1)))
        short, long = lists[:len(lists) - skip], lists[len(lists) - skip:]
        short = short[count[short] > 1]
        if not len(short):
            continue
        merged = np.concatenate([postings[first[i]:first[i] + count[i]] for i in short])
        seen = np.bincount(merged[merged < x], minlength=1)
        near = np.flatnonzero(seen >= need - skip)
        near = near[group[near] != group[x]]
        total = seen[near]
        for i in long if len(near) else ():
            ids = postings[first[i]:first[i] + count[i]]
            at = ids.searchsorted(near)
            total += ids[np.minimum(at, len(ids) - 1)] == near
        for y in near[100 * total >= 75 * (sizes[x] + sizes[near] - total)]:
            if group[y] != group[x]:
                links.append((order[x], order[int(y)]))
                group[group == group[x]] = group[y]
    return links


def _search(batch: pd.DataFrame) -> pd.DataFrame:
    sets = [np.unique(shingle_hashes(t)) for t in batch["text"]]
    ids = batch["doc_id"].to_numpy()
    return pd.DataFrame([(ids[a], ids[b]) for a, b in divide_skip(sets)], columns=["a", "b"]).astype("int64")


def _candidates(heads: DataFrame, part: float = HEAD) -> DataFrame:
    """(doc_id, root): documents that may have a partner, with those they may link to under one root.

    ``heads`` show ``part`` of each document's shingles.  A linked document shares
    part - 1/4 of its shingles within its head, and at least one of them is
    among the rarest that it shares.  Texts that merely quote a common passage
    share too little or only frequent shingles.
    """
    shown = heads.select("doc_id", "n", F.explode("head").alias("token"))
    # Frequency and first document come from one shuffle of the rows; a long list spills to disk.
    same = Window.partitionBy("token")
    listed = shown.select("doc_id", "n", F.count(F.lit(1)).over(same).alias("df"),
                          F.min("doc_id").over(same).alias("first")).where("df > 1")
    least = F.ceil(F.col("n") * F.lit(part - 0.25) - 1e-6).cast("int")
    shared = (listed.groupBy("doc_id", "n")
              .agg(F.sort_array(F.collect_list(F.struct("df", "first"))).alias("lists"))
              .where(F.size("lists") >= least))
    rarest = F.slice("lists", 1, F.size("lists") - F.greatest(least, F.lit(1)) + 1)
    edges = shared.select(F.col("doc_id").alias("a"), F.explode(F.array_distinct(
        F.transform(rarest, lambda x: x.first))).alias("b"))
    edges = stored(edges)
    roots = components(edges.where("a != b"))
    return edges.select(F.col("a").alias("node")).distinct().join(roots, "node").withColumnRenamed("node", "doc_id")


def _families(suspects: DataFrame, found: DataFrame, block: int) -> DataFrame:
    """``found`` with families of more than ``block`` documents parted by all of their shingles.

    Passages that make up a third of many texts chain them into one family,
    which grows with the corpus.  Where whole sets are shown, a document has to
    share three quarters of its shingles to stay, so few such chains hold.
    """
    large = stored(found.groupBy("root").count().where(F.col("count") > block).select("root"))
    if large.isEmpty():
        return found
    whole = (suspects.join(found.join(large, "root", "left_semi").select("doc_id"), "doc_id", "left_semi")
             .mapInPandas(partial(_heads, part=1.0), HEADS))
    parted = _candidates(whole, 1.0)
    return stored(found.join(large, "root", "left_anti").select("doc_id", "root").unionAll(parted.select("doc_id", "root")))


def near_groups(docs: DataFrame, text: str = "text", key: str = "doc_id", block: int = BLOCK) -> DataFrame:
    """One row per document: the size of its shingle set and the least key of its component.

    Documents with the same set form a class, and classes link where their sets
    are alike enough.  A document without words links with nothing.  ``block`` is
    how many documents one search compares; it does not change the result.  Keys are
    whole numbers; rows without one are left out, repeated rows count as copies,
    and an empty table gives no rows.
    """
    texts = docs.select(F.col(key).cast("long").alias("doc_id"), F.col(text).alias("text")).where("doc_id is not null")
    heads = stored(texts.mapInPandas(_heads, HEADS))
    same = ["n", "sum", "mix"]
    classes = stored(heads.where("n > 0").groupBy(*same).agg(F.min("doc_id").alias("first")))
    members = stored(heads.select("doc_id", *same).join(classes, same, "left")
                     .select("doc_id", "n", F.coalesce("first", "doc_id").alias("first")))
    # Copies that a mark lets through only add to the work; no first document is ever left out.
    firsts = marked(heads.where("n > 0"), "doc_id", classes.select("first"))
    found = stored(_candidates(firsts.where("marked")))
    suspects = stored(marked(texts, "doc_id", found.select("doc_id")).where("marked").drop("marked"))
    found = _families(suspects, found, block)
    # Small families share a search; each pair of blocks of a large one has its own.
    sizes = found.groupBy("root").agg(F.count(F.lit(1)).alias("size"))
    searches = max(1, found.count() // block)
    blocks = F.ceil(F.col("size") / block).cast("int")
    own = F.pmod(F.xxhash64("doc_id"), blocks).cast("int")
    pairs = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda b: F.struct(
        F.col("root").alias("of"), F.least(b, F.col("own")).alias("i"), F.greatest(b, F.col("own")).alias("j")))
    together = F.array(F.struct(F.pmod(F.xxhash64("root"), F.lit(searches)).alias("of"), F.lit(-1).alias("i"), F.lit(-1).alias("j")))
    dealt = (found.join(sizes, "root").withColumn("blocks", blocks).withColumn("own", own)
             .select("doc_id", F.explode(F.when(F.col("blocks") > 1, pairs).otherwise(together)).alias("search")))
    links = stored(suspects.join(dealt, "doc_id").groupBy("search").applyInPandas(_search, "a long, b long"))
    roots = components(links)
    return (members.join(roots.withColumnRenamed("node", "first"), "first", "left")
            .select(F.col("doc_id").alias(key), F.col("n").alias("n_shingles"),
                    F.coalesce("root", "first").alias("component_id")))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate components over every row of ``documents``."""
    return near_groups(table(spark, folder, "documents"))
