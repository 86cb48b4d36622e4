"""Conversations as training text: turns marked by a template, with the assistant's texts as the loss mask.

The template writes a user's turn as ``[INST] text[/INST]``, a system turn as
``[SYSTEM_PROMPT] text[/SYSTEM_PROMPT]``, an assistant's as `` text</s>`` and any
other role as ``[ROLE] role[/ROLE] text</s>``.  Where a text spells one of these
marks, a backslash after its bracket keeps it from being one; taking one
backslash away again restores the text.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MARK = r"/?(?:s>|INST\]|SYSTEM_PROMPT\]|ROLE\])"
TURN = re.compile(r"\[INST\] (?P<user>.*?)\[/INST\]|\[SYSTEM_PROMPT\] (?P<system>.*?)\[/SYSTEM_PROMPT\]"
                  r"|\[ROLE\] (?P<role>.*?)\[/ROLE\] (?P<other>.*?)</s>| (?P<assistant>.*?)</s>", re.S)
AROUND = {"user": ("[INST] ", "[/INST]"), "system": ("[SYSTEM_PROMPT] ", "[/SYSTEM_PROMPT]"), "assistant": (" ", "</s>")}

STRIDE = 1000     # turn numbers whose rows are written together
PART = 1 << 26    # bytes of one conversation after which a row of output is closed
STEP = 1 << 20    # bytes that one set of scatter indices covers
SCHEMA = "conv_id long, part long, n_turns long, text string, loss array<struct<start:int,end:int>>"


def escape(texts: pa.Array) -> pa.Array:
    return pc.replace_substring_regex(texts, pattern=rf"([<\[])(\\*{MARK})", replacement=r"\1\\\2")


def unescape(text: str) -> str:
    return re.sub(rf"([<\[])\\(\\*{MARK})", r"\1\2", text)


def scatter(out: np.ndarray, to: np.ndarray, data: np.ndarray, at: np.ndarray, length: np.ndarray) -> None:
    """Copies ``length`` bytes of ``data`` from each place ``at`` to the place ``to`` in ``out``."""
    ends = np.append(0, np.cumsum(length))
    i = 0
    while i < len(length):
        j = max(i + 1, int(np.searchsorted(ends, ends[i] + STEP, "right")) - 1)
        if j == i + 1:  # one text may be longer than a step: no index per byte for it
            out[to[i]:to[i] + length[i]] = data[at[i]:at[i] + length[i]]
        else:
            n = length[i:j]
            index = np.arange(ends[j] - ends[i]) - np.repeat(ends[i:j] - ends[i], n)
            out[index + np.repeat(to[i:j], n)] = data[index + np.repeat(at[i:j], n)]
        i = j


def _bytes_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All bytes of some texts, with each text's place and length."""
    texts = texts.cast(pa.large_binary())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    return np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8), offsets[:-1], np.diff(offsets)


def assemble(roles: pa.Array, texts: pa.Array, first: np.ndarray) -> tuple[pa.Array, pa.Array]:
    """The formatted conversations that start at the rows ``first``, and their loss spans in code points."""
    named = roles.dictionary_encode()
    kinds = named.dictionary.to_pylist()
    marks = [AROUND.get(k) or (f"[ROLE] {escape(pa.array([k]))[0]}[/ROLE] ", "</s>") for k in kinds]
    role = named.indices.to_numpy(zero_copy_only=False)
    before, before_at, before_len = _bytes_of(pa.array([m[0] for m in marks], pa.string()))
    after, after_at, after_len = _bytes_of(pa.array([m[1] for m in marks], pa.string()))
    data, text_at, text_len = _bytes_of(escape(texts))

    lengths = np.column_stack([before_len[role], text_len, after_len[role]])
    starts = np.append(0, np.cumsum(lengths))
    buffer = pa.allocate_buffer(int(starts[-1]))
    out = np.frombuffer(buffer, np.uint8)
    scatter(out, starts[:-1:3], before, before_at[role], lengths[:, 0])
    scatter(out, starts[1:-1:3], data, text_at, text_len)
    scatter(out, starts[2:-1:3], after, after_at[role], lengths[:, 2])

    bounds = np.append(starts[:-1:3][first], starts[-1])
    chats = pa.StringArray.from_buffers(len(first), pa.py_buffer(bounds.astype(np.int32)), buffer)
    learned = np.flatnonzero(np.array([k == "assistant" for k in kinds], bool)[role])
    inner = np.flatnonzero((out & 0xC0) == 0x80)  # bytes that continue a code point
    points = lambda at: at - np.searchsorted(inner, at)
    chat = np.searchsorted(first, learned, "right") - 1
    begin = points(bounds[:-1])[chat]
    spans = pa.StructArray.from_arrays([pa.array(points(starts[3 * learned + side]) - begin, pa.int32())
                                        for side in (1, 2)], ["start", "end"])
    return chats, pa.ListArray.from_arrays(pa.array(np.searchsorted(learned, np.append(first, len(role))), pa.int32()), spans)


def _format(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Formats turns that come sorted by conversation; a conversation waits until its last turn is there."""
    held, part, last = None, 0, None

    def written(rows: pa.Table) -> pa.RecordBatch:
        nonlocal part, last
        conv, block = (rows[c].to_numpy() for c in ("conv_id", "block"))
        first = np.append(0, np.flatnonzero((np.diff(conv) != 0) | (np.diff(block) != 0)) + 1)
        chats, loss = assemble(*(rows[c].combine_chunks() for c in ("role", "text")), first)
        parts = block[first] << 20
        part = part + 1 if last == (conv[0], block[0]) else 0  # goes on with what the row before began
        parts[0] += part
        part, last = part if len(first) == 1 else 0, (conv[-1], block[-1])
        turns = np.diff(np.append(first, len(conv)))
        return pa.RecordBatch.from_arrays([pa.array(conv[first]), pa.array(parts), pa.array(turns), chats, loss],
                                          ["conv_id", "part", "n_turns", "text", "loss"])

    for batch in batches:
        if not batch.num_rows:
            continue
        rows = pa.Table.from_batches([batch])
        rows = pa.concat_tables([held, rows]) if held is not None else rows
        conv, block = (rows[c].to_numpy() for c in ("conv_id", "block"))
        open_from = int(np.argmax((conv == conv[-1]) & (block == block[-1])))
        if rows[open_from:]["text"].nbytes > PART:
            open_from = len(conv)
        if open_from:
            yield written(rows[:open_from])
        held = rows[open_from:] if open_from < len(conv) else None
    if held is not None:
        yield written(held)


def format_chats(turns: DataFrame) -> DataFrame:
    """(conv_id, part, n_turns, text, loss): each conversation as one text, with the spans to learn from.

    ``turns`` holds conv_id, turn, role and text.  Turns go by number, those
    without one first; equal numbers go by role and text, and repeated rows
    stay.  A null role or text counts as empty, and rows without a conv_id belong
    to no conversation.  A conversation of more than 1,000 turn numbers or 64 MB is
    written in several rows, whose texts join in order of ``part``.
    """
    number = F.greatest(F.coalesce(F.col("turn").cast("long"), F.lit(0)), F.lit(0))
    rows = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"), F.floor(number / STRIDE).cast("long").alias("block"), "turn",
        F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    return (rows.repartition("conv_id", "block").sortWithinPartitions("conv_id", "block", "turn", "role", "text")
            .select("conv_id", "block", "role", "text").mapInArrow(_format, SCHEMA))


def read_turns(text: str) -> list[tuple[str, str]]:
    """The (role, text) turns that a formatted conversation holds."""
    found = []
    for turn in TURN.finditer(text):
        kind = turn.lastgroup
        found.append((unescape(turn["role"]) if kind == "other" else kind, unescape(turn[kind])))
    return found


def _digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
    conv, counts, hashes = None, [0, 0, 0], []
    row = lambda: (conv, counts[0], hashes[0].hexdigest(), counts[1], hashes[1].hexdigest(), counts[2])
    for batch in batches:
        done = []
        for chat in batch.to_pylist():
            if chat["conv_id"] != conv:
                if conv is not None:
                    done.append(row())
                conv, counts, hashes = chat["conv_id"], [0, 0, 0], [hashlib.sha256(), hashlib.sha256()]
            turns = read_turns(chat["text"])
            hashes[0].update("".join(f"{role}\n{text}\n" for role, text in turns).encode())
            learned = "".join(unescape(chat["text"][s["start"]:s["end"]]) for s in chat["loss"])
            hashes[1].update(learned.encode())
            counts = [counts[0] + len(turns), counts[1] + len(learned), counts[2] + len(chat["text"])]
        if done:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*done)], names)
    if conv is not None:
        yield pa.RecordBatch.from_arrays([pa.array([c]) for c in row()], names)


def chat_digests(chats: DataFrame) -> DataFrame:
    """What formatted conversations hold, read back from them: turns and learned text as counts and digests.

    ``turns_sha256`` covers role, newline, text, newline of each turn and ``loss_sha256`` all text under
    the loss mask, both as it was before formatting.  Compare them with the source to prove a round trip.
    """
    return (chats.repartition("conv_id").sortWithinPartitions("conv_id", "part").select("conv_id", "text", "loss")
            .mapInArrow(_digest, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, "
                                 "loss_sha256 string, formatted_chars long"))
