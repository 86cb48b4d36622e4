"""Packing tokenised documents into training sequences by harmonic classes."""

from __future__ import annotations

import functools
import json
import os
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from pulsefold.llm.common import stored, table, with_rank

CAPACITY = 2048
END_ID = 1
PIECES = "doc_id string, start long, length long, ids_crc32 long, doc_tokens long, row long"

# How byte-level BPE splits a text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@functools.lru_cache(maxsize=1)
def load_tokenizer(path: str) -> tiktoken.Encoding:
    """A byte-level BPE tokenizer from its ``tokenizers`` JSON file.

    The file writes each byte as one printable character; ids follow the
    order of the merges, which is the rank that the encoder needs.  Tokens added
    to the model, such as the end of a text, are found whole where a text spells them out.
    """
    with open(path, encoding="utf-8") as f:
        model = json.load(f)
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    byte_of = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
    special = {t["content"]: t["id"] for t in model["added_tokens"]}
    ranks = {bytes(byte_of[c] for c in token): i
             for token, i in model["model"]["vocab"].items() if token not in special}
    return tiktoken.Encoding(os.path.basename(path), pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)


@functools.lru_cache(maxsize=1)
def plain_tokenizer(path: str) -> Tokenizer:
    """The same tokenizer as its own library runs it: slower, and at home with any text."""
    return Tokenizer.from_file(path)


def piece_lengths(tokens: int, capacity: int = CAPACITY) -> list[int]:
    """Full sequences first, then the rest as powers of two, largest first."""
    rest = tokens % capacity
    return [capacity] * (tokens // capacity) + [1 << b for b in reversed(range(capacity.bit_length())) if rest >> b & 1]


def _tokenized(path: str, capacity: int) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        fast = load_tokenizer(path)

        def encode(text: str) -> list[int]:
            try:
                return fast.encode(text, allowed_special="all")
            except ValueError:  # a very long run of white space is too much for its pattern matcher
                return plain_tokenizer(path).encode(text, add_special_tokens=False).ids

        for batch in batches:
            out = []
            for key, row, text in zip(batch["doc_id"], batch["row"], batch["text"]):
                ids = np.array([*encode(text), END_ID], "<u4")
                n, start = len(ids), 0
                for length in piece_lengths(n, capacity):
                    out.append((key, start, length, zlib.crc32(ids[start:start + length]), n, row))
                    start += length
            yield pd.DataFrame(out, columns=["doc_id", "start", "length", "ids_crc32", "doc_tokens", "row"])
    return cut


def pack(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY, text: str = "text", key: str = "doc_id") -> DataFrame:
    """One row per piece of a document: the sequence that holds it and where.

    ``capacity`` is a power of two, and so is every piece: class k holds
    pieces of capacity / 2**k tokens, and 2**k of them fill a sequence with no
    padding.  Bins of a class are filled in order by piece number alone, so
    each worker places its pieces without seeing the others'.  The pieces left
    over in a class form sequences whose lengths are powers of two as well.

    A null or empty text is one piece that holds only the end token.  Repeated
    rows are packed each; an empty table gives no pieces.
    """
    # As text, keys keep all their digits in Python even beside a null.
    cut = docs.select(F.col(key).cast("long").cast("string").alias("doc_id"), F.monotonically_increasing_id().alias("row"),
                      F.coalesce(F.col(text), F.lit("")).alias("text"))
    pieces = stored(cut.mapInPandas(_tokenized(tokenizer, capacity), PIECES).withColumn("doc_id", F.col("doc_id").cast("long")))
    placed = with_rank(pieces, ["length"], ["row", "start"], "nth")
    totals = pieces.groupBy("length").agg(F.count(F.lit(1)).alias("n"))
    # Per class: full bins, then one sequence for each power of two in what is left.
    rows = []
    first = 0
    for length, n in sorted((r.length, r.n) for r in totals.collect()):
        per_bin = capacity // length
        full = n // per_bin
        rows.append((length, 0, full * per_bin, per_bin, first))
        first, at = first + full, full * per_bin
        for bit in reversed(range(per_bin.bit_length())):
            if (n - at) >> bit:
                rows.append((length, at, at + (1 << bit), 1 << bit, first))
                first, at = first + 1, at + (1 << bit)
    plan = docs.sparkSession.createDataFrame(
        rows, "length long, from_nth long, to_nth long, per_bin long, first_sequence long")
    plan = plan.groupBy("length").agg(F.collect_list(F.struct("from_nth", "to_nth", "per_bin", "first_sequence")).alias("runs"))
    run = F.filter("runs", lambda r: (r.from_nth <= F.col("nth")) & (F.col("nth") < r.to_nth)).getItem(0)
    inside = F.col("nth") - F.col("run.from_nth")
    return placed.join(F.broadcast(plan), "length").withColumn("run", run).select(
        F.col("doc_id").alias(key), "start", "length", "ids_crc32", "doc_tokens",
        (F.col("run.first_sequence") + F.floor(inside / F.col("run.per_bin"))).alias("sequence_id"),
        (inside % F.col("run.per_bin") * F.col("length")).alias("offset"))


def tokenizer_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every row of ``documents`` in sequences of at most 2,048 tokens."""
    return pack(table(spark, folder, "documents"), tokenizer_path())
