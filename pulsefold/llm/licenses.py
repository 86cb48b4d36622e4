"""Licence notices inside documents, found by MinHash over overlapping windows."""

from __future__ import annotations

import re
import string
from collections import defaultdict
from collections.abc import Iterator
from math import ceil, log

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsefold.llm.common import table
from pulsefold.llm.shingles import SHINGLE, Spans, mixed

CONTAINED = 0.75
MISSED = 1 / 80_000  # the most that chance may hide of notices with CONTAINED of their shingles

# Customary wording of common licence notices.
NOTICES = {
    "MIT": [
        "Released under the MIT License.",
        "under the MIT License",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        "associated documentation files (the \"Software\"), to deal in the Software without restriction"],
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0.",
        "you may not use this file except in compliance with the License. You may obtain a copy of the License at"],
    "BSD": [
        "Redistribution and use in source and binary forms, with or without modification, are permitted "
        "provided that the following conditions are met",
        "SPDX-License-Identifier: BSD-2-Clause", "SPDX-License-Identifier: BSD-3-Clause"],
    "ISC": [
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted, provided that the above copyright notice and this permission notice appear in all copies"],
    "MPL-2.0": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        "Licensed under the Mozilla Public License, version 2.0."],
    "CC-BY-NC-4.0": [
        "Licensed under CC BY-NC 4.0.", "under CC BY-NC 4.0",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."],
    "CC-BY-SA-4.0": [
        "under CC BY-SA 4.0",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."],
    "CC-BY-4.0": [
        "under CC BY 4.0",
        "This work is licensed under a Creative Commons Attribution 4.0 International License."],
    "CC0-1.0": ["has waived all copyright and related or neighboring rights to", "CC0 1.0 Universal"],
    "All rights reserved": ["All rights reserved."],
}
for _name, _work, _title, _version in [
        ("GPL-2.0", "program", "General", "2"), ("GPL-3.0", "program", "General", "3"),
        ("LGPL-2.1", "library", "Lesser General", "2.1"), ("LGPL-3.0", "library", "Lesser General", "3"),
        ("AGPL-3.0", "program", "Affero General", "3")]:
    NOTICES[_name] = [
        f"This work is licensed under the GNU {_title} Public License, version {_version}.",
        f"This {_work} is free software: you can redistribute it and/or modify it under the terms of the GNU "
        f"{_title} Public License as published by the Free Software Foundation, either version {_version} of the License"]
for _name in NOTICES.keys() - {"BSD", "All rights reserved"}:
    NOTICES[_name].append(f"SPDX-License-Identifier: {_name}")

_MARKS = bytes.maketrans(string.punctuation.encode(), b" " * len(string.punctuation))


def spaced(text: str | None) -> bytes:
    """A text in small letters A-Z with a space for each byte of punctuation, so that places stay."""
    data = (text or "").encode().lower().translate(_MARKS)
    if not data.isascii():  # curly quotes, dashes, and signs such as the copyright sign
        data = re.sub(rb"\xc2[\xa0-\xbf]", b"  ", re.sub(rb"\xe2\x80[\x80-\xbf]", b"   ", data))
    return data


class Words:
    """Hashes of a text's runs of words, of any length."""

    def __init__(self, data: bytes):
        joined = b" ".join(data.split())
        self.spans = Spans(joined)
        gaps = np.flatnonzero(self.spans.bytes == 32)
        self.starts, self.ends = np.append(0, gaps + 1), np.append(gaps, len(joined))
        self.count = len(self.starts) if joined else 0

    def shingles(self, size: int) -> np.ndarray:
        if self.count < size:
            return np.zeros(0, np.uint64)
        return self.spans.hashes(self.starts[:self.count - size + 1], self.ends[size - 1:])


def windows_for(n: int) -> tuple[int, int, int]:
    """(step, blocks, bands) of the windows for a notice of ``n`` shingles.

    A window is some blocks of ``step`` shingles, enough for one to hold the whole notice
    wherever it starts.  If the least share of the notice is there, each band
    finds it with a chance of what the two have in common, out of all their shingles.
    """
    step = max(1, 1 << int(n - 1).bit_length() - 2) if n > 2 else 1
    blocks = n if step == 1 else -(-(n - 1) // step) + 1
    shared = ceil(CONTAINED * n)
    alike = shared / (blocks * step + n - shared)
    return step, blocks, 1 if alike == 1 else ceil(log(MISSED) / log(1 - alike))


class Templates:
    """Notices by their MinHash bands, and the windows that suit them.

    A notice of fewer words than a shingle has one shingle, as long as itself.
    """

    def __init__(self, notices: dict[str, list[str]]):
        self.sets: list[tuple[str, np.ndarray]] = []
        self.bands: dict[tuple[int, int, int], dict[int, list[int]]] = defaultdict(lambda: defaultdict(list))
        self.counts: dict[tuple[int, int, int], int] = defaultdict(int)
        for name, words in ((name, Words(spaced(t))) for name, texts in notices.items() for t in texts):
            if not words.count:
                continue
            size = min(SHINGLE, words.count)
            hashes = words.shingles(size)
            step, blocks, bands = windows_for(len(hashes))
            kind = size, step, blocks
            self.counts[kind] = max(self.counts[kind], bands)
            self.sets.append((name, np.unique(hashes)))
            self.bands[kind][-1].append(len(self.sets) - 1)
        # Odd factors: each puts all hashes in an order of its own.
        self.factors = mixed(np.arange(1, max(self.counts.values(), default=0) + 1, dtype=np.uint64)) | np.uint64(1)
        for kind, found in self.bands.items():
            for i in found.pop(-1):
                for key in (self.sets[i][1][:, None] * self.factors[:self.counts[kind]]).min(axis=0).tolist():
                    found[key].append(i)
        # Notices of other licences whose wording also holds most of this one, as those of one family do.
        self.rivals = [[j for j, (other, theirs) in enumerate(self.sets)
                        if other != name and np.isin(own, theirs).mean() >= CONTAINED] for name, own in self.sets]
        self.keys = {kind: np.array(sorted(self.bands[kind]), np.uint64) for kind in sorted(self.bands)}
        self.hints = {kind: np.isin(np.arange(1 << 16), keys.astype(np.uint16)) for kind, keys in self.keys.items()}

    def closest_rival(self, i: int, hashes: np.ndarray, start: int, end: int) -> float:
        """The largest share that a rival of notice ``i`` has of its own shingles around a window."""
        sets = [self.sets[j][1] for j in self.rivals[i]]
        return max((float(np.isin(s, hashes[max(start - len(s), 0):end + len(s)]).mean()) for s in sets), default=0.0)

    def find(self, text: str | None) -> dict[str, tuple[float, int]]:
        """The notices in a whole text: share of their shingles found and first word of the window."""
        found: dict[str, tuple[float, int]] = {}
        data = spaced(text)
        words = Words(data)
        size = length = 0
        for kind, keys in self.keys.items():
            if kind[0] != size:
                size, length = kind[0], 1
                hashes = words.shingles(size)
                most = max(n for k, n in self.counts.items() if k[0] == size)
                values = hashes[:, None] * self.factors[:most]
            if not len(hashes):
                continue
            _, step, blocks = kind
            # Least values of blocks of 1, 2, 4 ... shingles, each from the blocks half as long.
            while length < step:
                last = values[len(values) // 2 * 2:]
                values = np.concatenate([np.minimum(values[:-1:2], values[1::2]), last])
                length *= 2
            # Windows start a block apart; a text shorter than a window is one window.
            part = values[:, :self.counts[kind]]
            count = max(len(part) - blocks + 1, 1)
            least = part[:count]
            for i in range(1, min(blocks, len(part))):
                least = np.minimum(least, part[i:i + count])
            # A look at 16 bits rules out nearly all windows before the search for whole values.
            likely = np.flatnonzero(self.hints[kind][least.astype(np.uint16)].any(axis=1))
            seen = least[likely]
            at = np.minimum(keys.searchsorted(seen), len(keys) - 1)
            for window in likely[(keys[at] == seen).any(axis=1)].tolist():
                inside = hashes[window * step:(window + blocks) * step]
                for i in {i for k in least[window].tolist() for i in self.bands[kind].get(k, ())}:
                    name, wanted = self.sets[i]
                    share = float(np.isin(wanted, inside).mean())
                    if (share >= CONTAINED and share > found.get(name, (0.0, 0))[0]
                            and share >= self.closest_rival(i, hashes, window * step, (window + blocks) * step)):
                        found[name] = (share, window * step)
        return {name: (share, word_at(text, data, nth)) for name, (share, nth) in found.items()}


def word_at(text: str, data: bytes, nth: int) -> int:
    """The place among the words of ``text``, as white space parts them, of the nth word of ``data``."""
    start = next(m.start() for i, m in enumerate(re.finditer(rb"\S+", data)) if i == nth)
    return len((text.encode()[:start] + b"x").split()) - 1


def scan(docs: DataFrame, notices: dict[str, list[str]] | None = None, text: str = "text", key: str = "doc_id") -> DataFrame:
    """(key, licence, containment, word): each licence that a document names, with its best window.

    A notice counts when a window holds three quarters or more of its five-word
    shingles, or all of a shorter notice; punctuation does not matter.  Where licences share most of their wording,
    as the GNU ones do, only the closest notice in a place counts.  Null and empty texts, and documents
    without a notice, give no row; repeated rows are scanned each.
    """
    wanted = NOTICES if notices is None else notices

    def found(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        templates = Templates(wanted)
        for batch in batches:
            yield pd.DataFrame(
                [(k, name, share, word) for k, t in zip(batch["k"], batch["t"])
                 for name, (share, word) in templates.find(t).items()], columns=["doc_id", "licence", "containment", "word"])

    return (docs.select(F.col(key).cast("long").alias("k"), F.col(text).alias("t"))
            .mapInPandas(found, "doc_id long, licence string, containment double, word long")
            .withColumnRenamed("doc_id", key))


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Licence notices in every row of ``documents``."""
    return scan(table(spark, folder, "documents"))
