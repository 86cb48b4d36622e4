"""Faults in the structure of conversations, and the cheapest edits that mend it.

A sound conversation is empty, or an optional system turn and then pairs of a
user's and an assistant's turn.  Edits are K(eep), R(erole to user or
assistant), D(elete) and I(nsert an empty turn).
"""

from __future__ import annotations

import functools
import hashlib
import os
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulsefold.llm.common import stored, with_rank

COSTS = {"D": 4, "I": 3, "K": 0, "R": 3}
TRUNCATED = 3  # on top, for each truncated turn that stays
DIGIT = {"D": 1, "I": 2, "K": 3, "R": 4}  # in the order of the letters; 0 stands for the end
# What may follow: 0 nothing yet, 1 a system turn, 2 a user's, 3 an assistant's.
NEXT = {(0, "s"): 1, (0, "u"): 2, (1, "u"): 2, (2, "a"): 3, (3, "u"): 2}
BLOCK = 256  # turns that one search covers


@functools.lru_cache(maxsize=None)  # one entry per role and fault
def steps(turn: str) -> list[tuple[int, int, int, int, int]]:
    """The cheapest ways past a turn: (state before, state after, cost, edits as octal digits, their count).

    Up to two inserts may go before the turn, whose edit comes last.  An
    empty ``turn`` is the end of a conversation, which takes inserts only.
    """
    best: dict = {}

    def reach(enter: int, state: int | None, cost: int, edits: str) -> None:
        if state is not None:
            best[enter, state] = min(best.get((enter, state), (cost, edits)), (cost, edits))

    role, fault = turn or ("", "")
    for enter in range(4):
        ways = [(enter, "")]
        for state, edits in ways:
            if len(edits) < 2:
                ways += [(NEXT[state, new], edits + "I") for new in "ua" if (state, new) in NEXT]
        for state, edits in ways:
            cost = COSTS["I"] * len(edits)
            if not turn:
                reach(enter, state, cost, edits)
                continue
            reach(enter, state, cost + COSTS["D"], edits + "D")
            if fault not in "bd":
                cost += TRUNCATED if fault == "t" else 0
                reach(enter, NEXT.get((state, role)), cost + COSTS["K"], edits + "K")
                for new in "ua":
                    reach(enter, NEXT.get((state, new)), cost + COSTS["R"], edits + "R")
    return [(enter, leave, cost, int("".join(str(DIGIT[e]) for e in edits) or "0", 8), len(edits))
            for (enter, leave), (cost, edits) in best.items()]


@functools.lru_cache(maxsize=1 << 16)
def cheapest(turns: str, enter: int) -> dict[int, tuple[int, str]]:
    """Each state reachable from ``enter`` over ``turns``: the least cost and the edits, as letters.

    ``turns`` has two characters a turn: the initial of its role, and its fault
    (b, d, t or a space).  A path's weight is one integer: the cost in its high
    digits, then one octal digit per edit in order, zeros after the last, so
    the least integer is the least cost and, among equals, the first audit in
    ASCII order.  Of two paths to one state that cost the same, neither
    audit begins the other, as further edits without a turn are paid inserts.
    So the lesser stays the lesser whatever follows.
    """
    digits = 3 * (len(turns) // 2 or 1)  # two inserts and an edit per turn
    best = {enter: (0, 0)}
    for at in range(0, len(turns) or 1, 2):
        found: dict = {}
        for before, after, cost, edits, count in steps(turns[at:at + 2]):
            if before in best:
                weight, used = best[before]
                weight += (cost << 3 * digits) + (edits << 3 * (digits - used - count))
                if after not in found or weight < found[after][0]:
                    found[after] = weight, used + count
        best = found
    letters = str.maketrans({str(digit): letter for letter, digit in DIGIT.items()} | {"0": ""})
    low = (1 << 3 * digits) - 1
    return {state: (weight >> 3 * digits, f"{weight & low:o}".translate(letters)) for state, (weight, _) in best.items()}


def joined(paths: dict[int, tuple[int, str]], block: list[dict[int, tuple[int, str]]]) -> dict[int, tuple[int, str]]:
    """``paths`` carried on over a block, given as the paths from each state into it."""
    found: dict = {}
    for enter, (cost, audit) in paths.items():
        for leave, (more, edits) in block[enter].items():
            found[leave] = min(found.get(leave, (cost + more, audit + edits)), (cost + more, audit + edits))
    return found


def _search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = []
        for conv, block, turns in zip(batch["conv_id"], batch["block"], batch["turns"]):
            initials = turns[::2]
            illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
            for enter in range(4) if block else [0]:
                for leave, (cost, audit) in cheapest(turns, enter).items():
                    rows.append((conv, block, enter, leave, cost, audit, illegal, initials[0] + initials[-1]))
        yield pd.DataFrame(rows, columns=["conv_id", "block", "enter", "leave", "cost", "audit", "illegal", "ends"])


def _join(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """One row per conversation from the paths over its blocks, which come in order."""
    conv, at, illegal, ends, sure = None, None, 0, "", []
    paths: dict = {}
    block: list[dict] = []

    def advance() -> None:
        nonlocal paths
        paths = joined(paths, block)
        shared = os.path.commonprefix([audit for _, audit in paths.values()])  # decided: no longer compared
        sure.append(shared)
        paths = {state: (cost, audit[len(shared):]) for state, (cost, audit) in paths.items()}

    def finished() -> tuple:
        advance()
        whole = joined(paths, [cheapest("", state) for state in range(4)])
        cost, audit = min(whole[state] for state in (0, 3) if state in whole)
        return conv, illegal, cost, "".join(sure) + audit

    for batch in batches:
        done = []
        for row in batch.itertuples(index=False):
            if row.conv_id != conv:
                if conv is not None:
                    done.append(finished())
                conv, at, illegal, ends, sure = row.conv_id, None, 0, "", []
                paths, block = {0: (0, "")}, [{}, {}, {}, {}]
            if row.block != at:
                if at is not None:
                    advance()
                illegal += row.illegal + (at is not None and ends[1] + row.ends[0] not in ("su", "ua", "au"))
                at, ends, block = row.block, row.ends, [{}, {}, {}, {}]
            block[row.enter][row.leave] = row.cost, row.audit
        yield pd.DataFrame(done, columns=["conv_id", "illegal", "cost", "audit"])
    if conv is not None:
        yield pd.DataFrame([finished()], columns=["conv_id", "illegal", "cost", "audit"])


def _edits(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The turns that each audit leaves: their places, and which turn or role they take."""
    for batch in batches:
        rows = []
        for conv, audit in zip(batch["conv_id"], batch["audit"]):
            kept = len(audit) - audit.count("D")
            place, rank = kept % 2 * -1, 0  # an odd number of turns begins with a system turn
            for letter in audit:
                if letter != "D":
                    role = ("user", "assistant")[place % 2] if letter in "IR" else None
                    rows.append((conv, place, None if letter == "I" else rank, role))
                    place += 1
                rank += letter != "I"
                if len(rows) == 10000:
                    yield pd.DataFrame(rows, columns=["conv_id", "place", "rank", "new_role"]).astype({"rank": "Int64"})
                    rows = []
        yield pd.DataFrame(rows, columns=["conv_id", "place", "rank", "new_role"]).astype({"rank": "Int64"})


class Repair:
    """Faults and cheapest edits of all conversations in ``turns`` (conv_id, turn, role, text).

    Turns go by number, those without one first, and equal numbers by role and text.  A null role or text
    counts as one space, and rows without a conv_id are left out.  A turn's first fault counts: blank
    (no text), duplicate (role and text seen earlier in the conversation), truncated (its text
    does not end in ``.``, ``!`` or ``?``).  A conversation of any length is searched in blocks of turns, side by side.
    """

    def __init__(self, turns: DataFrame):
        text, role = (F.coalesce(c, F.lit(" ")) for c in ("text", "role"))
        self.rows = stored(turns.where("conv_id is not null").select(
            F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"),
            role.alias("role"), text.alias("text"), F.monotonically_increasing_id().alias("row")))
        last = F.regexp_extract("text", r"([^\x20\x09-\x0D])[\x20\x09-\x0D]*\z", 1)
        traits = self.rows.select("conv_id", "turn", "role", F.sha2("text", 256).alias("sha"), "row", last.alias("last"))
        ranked = stored(with_rank(traits, ["conv_id"], ["conv_id", "turn", "role", "sha", "row"], "rank"))
        seen = ranked.where("last != ''").groupBy("conv_id", "role", "sha").agg(F.min("rank").alias("rank"))
        fault = (F.when(F.col("last") == "", "b").when(F.col("new").isNull(), "d")
                 .when(~F.col("last").isin(".", "!", "?"), "t").otherwise(" "))
        initial = F.when(F.col("role").rlike("^[sua]"), F.substring("role", 1, 1)).otherwise("-")
        self.turns = stored(ranked.join(seen.select("conv_id", "rank", F.lit(True).alias("new")), ["conv_id", "rank"], "left")
                            .select("conv_id", "turn", "rank", "row", initial.alias("initial"), fault.alias("fault")))

    @functools.cached_property
    def conversations(self) -> DataFrame:
        """One row per conversation: its missing turn numbers, faults, cost of repair and edits in order."""
        counts = self.turns.groupBy("conv_id").agg(
            F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).alias("gaps"),
            *(F.count_if(F.col("fault") == name[0]).alias(name) for name in ("blank", "duplicate", "truncated")))
        row = F.struct("rank", F.concat("initial", "fault").alias("turn"))
        blocks = (self.turns.groupBy("conv_id", F.floor(F.col("rank") / BLOCK).alias("block"))
                  .agg(F.array_join(F.transform(F.sort_array(F.collect_list(row)), lambda x: x.turn), "").alias("turns")))
        paths = blocks.mapInPandas(_search, "conv_id long, block long, enter int, leave int, cost long, audit string, "
                                            "illegal long, ends string")
        repairs = (paths.repartition("conv_id").sortWithinPartitions("conv_id", "block")
                   .mapInPandas(_join, "conv_id long, illegal long, cost long, audit string"))
        return stored(counts.join(repairs, "conv_id"))

    @functools.cached_property
    def repaired(self) -> DataFrame:
        """(conv_id, place, role, text): the turns of all mended conversations, by ascending place."""
        edits = self.conversations.select("conv_id", "audit").mapInPandas(
            _edits, "conv_id long, place long, rank long, new_role string")
        placed = edits.join(self.turns.select("conv_id", "rank", "row"), ["conv_id", "rank"], "left")
        return placed.join(self.rows.select("row", "role", "text"), "row", "left").select(
            "conv_id", "place", F.coalesce("new_role", "role").alias("role"), F.coalesce("text", F.lit("")).alias("text"))


def _digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    conv, digest = None, None
    for batch in batches:
        done = []
        for row in batch.itertuples(index=False):
            if row.conv_id != conv:
                if conv is not None:
                    done.append((conv, digest.hexdigest()))
                conv, digest = row.conv_id, hashlib.sha256()
            else:
                digest.update(b"\n")
            digest.update(f"{row.role}:{row.text}".encode())
        yield pd.DataFrame(done, columns=["conv_id", "repaired_sha256"])
    if conv is not None:
        yield pd.DataFrame([(conv, digest.hexdigest())], columns=["conv_id", "repaired_sha256"])


def repair_report(conversations: DataFrame, turns: DataFrame) -> DataFrame:
    """One row for each conv_id of ``conversations``: faults and repairs of its ``turns``, and a digest of the result.

    The digest covers the mended turns as ``role:text`` lines.  A conversation without turns has no faults.
    """
    repair = Repair(turns)
    digests = (repair.repaired.repartition("conv_id").sortWithinPartitions("conv_id", "place")
               .mapInPandas(_digest, "conv_id long, repaired_sha256 string"))
    zero = {name: 0 for name in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")}
    return (conversations.select(F.col("conv_id").cast("long").alias("conv_id")).distinct()
            .join(repair.conversations, "conv_id", "left").join(digests, "conv_id", "left")
            .fillna(zero | {"audit": "", "repaired_sha256": hashlib.sha256().hexdigest()})
            .select("conv_id", *zero, "audit", "repaired_sha256"))
