"""Decode stored HDF5 recordings on the executors.

Input is a table with one row per file: ``file_id`` and the file's bytes in
``content``.  Each task decodes its files one at a time and streams samples
back in bounded batches.  The reader covers what watches write: superblock
version 0, symbol-table groups, version-1 object headers and contiguous
arrays.  Anything else is reported in ``decode_error``; such a file yields no
samples, and one bad file never affects another.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from pulsefold.operators.flat import FLAT_DATASETS

BATCH_ROWS = 1 << 18  # samples handed back at a time

# The value array of each grouped sensor.  The accelerometer's axes are not
# used by the minute tables, so only its times are read.
GROUPED_VALUE = {"Accelerometer": None, "Heart_rate": "heart_rate", "Step_count": "steps"}
IDENTITY = {"grouped": "pin", "flat": "deviceid"}

HEADER = ("file_id long, root_group string, attr_kind string, attr_text string, "
          "groups array<string>, datasets array<string>, decode_error string")
GROUPED_SAMPLES = "file_id long, sensor string, pos long, t double, value double"
FLAT_SAMPLES = "file_id long, pos long, " + ", ".join(f"{n} double" for n in FLAT_DATASETS)

# What reading outside a file's bounds, or bytes that make no sense there, raises.
BROKEN = (ValueError, KeyError, IndexError, OverflowError, MemoryError, struct.error)

SIGNATURE = b"\x89HDF\r\n\x1a\n"
NOWHERE = (1 << 64) - 1  # the address of an array without data
# Message types of an object header.
DATASPACE, DATATYPE, LAYOUT, ATTRIBUTE, CONTINUATION, SYMBOL_TABLE = 1, 3, 8, 12, 16, 17


class StoredFile:
    """The groups, arrays and attributes of one HDF5 file held in memory."""

    def __init__(self, content: bytes):
        self.data = content
        if content[:8] != SIGNATURE:
            raise ValueError("file signature not found")
        if content[8] != 0:
            raise ValueError(f"superblock version {content[8]} is not supported")
        end, = self._read("<Q", 40)
        if end > len(content):
            raise ValueError(f"truncated file: {len(content)} of {end} bytes")
        self.root, = self._read("<Q", 64)

    def _read(self, form: str, at: int) -> tuple:
        return struct.unpack_from(form, self.data, at)

    def _expect(self, mark: bytes, at: int) -> None:
        if self.data[at:at + 4] != mark:
            raise ValueError(f"{mark.decode()} block not found at {at}")

    def messages(self, header: int) -> list[tuple[int, int]]:
        """(type, address of the body) of an object's header messages."""
        version, _, count, _, size = self._read("<BBHII", header)
        if version != 1:
            raise ValueError(f"object header version {version} is not supported")
        blocks, found = [(header + 16, size)], []
        for at, length in blocks:
            end = at + length
            while at + 8 <= end and len(found) < count:
                kind, body = self._read("<HH", at)
                found.append((kind, at + 8))
                if kind == CONTINUATION:
                    blocks.append(self._read("<QQ", at + 8))
                at += 8 + body
        return found

    def links(self, header: int) -> dict[str, int] | None:
        """Names and object headers in a group, in stored order; None for an array."""
        table = dict(self.messages(header)).get(SYMBOL_TABLE)
        if table is None:
            return None
        tree, heap = self._read("<QQ", table)
        self._expect(b"HEAP", heap)
        names, = self._read("<Q", heap + 24)
        found, nodes, seen = {}, [tree], set()
        while nodes:
            node = nodes.pop(0)
            if node in seen:
                raise ValueError(f"index block at {node} leads back to itself")
            seen.add(node)
            if self.data[node:node + 4] == b"TREE":
                used, = self._read("<H", node + 6)
                nodes.extend(self._read("<Q", node + 32 + 16 * i)[0] for i in range(used))
                continue
            self._expect(b"SNOD", node)
            for i in range(self._read("<H", node + 6)[0]):
                name, target = self._read("<QQ", node + 8 + 40 * i)
                start = names + name
                found[self.data[start:self.data.index(b"\0", start)].decode()] = target
        return found

    def _shape(self, at: int) -> tuple[int, ...]:
        version, rank = self._read("<BB", at)
        return self._read(f"<{rank}Q", at + (8 if version == 1 else 4))

    def _number_type(self, at: int) -> np.dtype:
        kind, size = self.data[at] & 15, self._read("<I", at + 4)[0]
        order = ">" if self.data[at + 1] & 1 else "<"
        if kind == 1:
            return np.dtype(f"{order}f{size}")
        if kind == 0:
            return np.dtype(f"{order}{'i' if self.data[at + 1] & 8 else 'u'}{size}")
        raise ValueError(f"array of type class {kind} is not supported")

    def array(self, header: int) -> np.ndarray:
        """A contiguous array of numbers, as doubles."""
        found = dict(self.messages(header))
        n = int(np.prod(self._shape(found[DATASPACE]), dtype="int64"))
        version, storage = self._read("<BB", found[LAYOUT])
        if (version, storage) != (3, 1):
            raise ValueError("only contiguous arrays are supported")
        at, = self._read("<Q", found[LAYOUT] + 2)
        if n == 0 or at == NOWHERE:
            return np.zeros(n)
        return np.frombuffer(self.data, self._number_type(found[DATATYPE]), n, at).astype("float64")

    def attribute(self, wanted: str) -> tuple[str | None, str | None]:
        """Kind of one of the root's attributes and its value as text."""
        for kind, at in self.messages(self.root):
            if kind != ATTRIBUTE:
                continue
            version, _, *sizes = self._read("<BBHHH", at)
            # Version 1 pads each part to eight bytes; version 3 names the text encoding.
            parts = [-(-s // 8) * 8 if version == 1 else s for s in sizes]
            start = at + (9 if version == 3 else 8)
            name = self.data[start:start + sizes[0]].split(b"\0")[0].decode()
            if name == wanted:
                type_at = start + parts[0]
                return self._value(type_at, self._shape(type_at + parts[1]), type_at + parts[1] + parts[2])
        return None, None

    def _value(self, type_at: int, shape: tuple[int, ...], at: int) -> tuple[str, str]:
        kind, size = self.data[type_at] & 15, self._read("<I", type_at + 4)[0]
        if kind == 9 and not shape:
            return "str", self._shared_text(at)
        if kind == 3 and not shape:
            return "bytes", str(self.data[at:at + size].rstrip(b"\0"))
        if kind not in (0, 1):
            return "other", f"type class {kind}"
        form = self._number_type(type_at)
        values = np.frombuffer(self.data, form, int(np.prod(shape, dtype="int64")), at)
        if shape:
            return "array", str(values.reshape(shape))
        return form.newbyteorder("=").name, str(values[0])

    def _shared_text(self, at: int) -> str:
        length, heap, wanted = self._read("<IQI", at)
        if not length:
            return ""
        self._expect(b"GCOL", heap)
        end, at = heap + self._read("<Q", heap + 8)[0], heap + 16
        while at < end:
            index, _, _, size = self._read("<HHIQ", at)
            if index == wanted:
                return self.data[at + 16:at + 16 + length].decode()
            if index == 0:
                break
            at += 16 + -(-size // 8) * 8
        raise ValueError("text of an attribute not found")


def decode(content: bytes | None, layout: str) -> tuple[dict, dict[str, np.ndarray]]:
    """A file's header row and its arrays by dataset name; raises if any part is broken."""
    f = StoredFile(content or b"")
    top = f.links(f.root) or {}
    header = dict(zip(("attr_kind", "attr_text"), f.attribute(IDENTITY[layout])))
    wanted = set(FLAT_DATASETS)
    if layout == "grouped":
        header["root_group"] = next(iter(top), None)
        top = (f.links(top[header["root_group"]]) or {}) if top else {}
        header["groups"] = list(top)
        wanted = {f"{s}/Ch_0/Data/{d}" for s, value in GROUPED_VALUE.items() for d in ("t", value)}
    arrays, datasets, todo, groups = {}, [], list(top.items()), {f.root}
    while todo:
        name, at = todo.pop(0)
        inner = f.links(at)
        if inner is not None:
            if at in groups:
                raise ValueError(f"group {name} is linked twice")
            groups.add(at)
            todo.extend((f"{name}/{k}", v) for k, v in inner.items())
            continue
        datasets.append(name)
        if name in wanted:
            arrays[name] = f.array(at)
    return header | {"datasets": datasets}, arrays


def _zipped(arrays: dict[str, np.ndarray | None], fixed: dict) -> Iterator[pa.RecordBatch]:
    """Parallel arrays as rows by position; null where an array is absent or shorter."""
    n = max((len(a) for a in arrays.values() if a is not None), default=0)
    for low in range(0, n, BATCH_ROWS):
        pos = np.arange(low, min(n, low + BATCH_ROWS))
        columns = {k: pa.array([v]).take(pa.array(np.zeros(len(pos), "int64"))) for k, v in fixed.items()}
        columns["pos"] = pa.array(pos)
        for name, a in arrays.items():
            part = np.zeros(0) if a is None else a[low:low + len(pos)]
            # The mask keeps a stored NaN apart from a missing value.
            columns[name] = pa.array(np.append(part, np.zeros(len(pos) - len(part))),
                                     mask=np.arange(len(pos)) >= len(part))
        yield pa.RecordBatch.from_pydict(columns)


def _samples(file_id: int, layout: str, arrays: dict[str, np.ndarray]) -> Iterator[pa.RecordBatch]:
    if layout == "flat":
        yield from _zipped({n: arrays.get(n) for n in FLAT_DATASETS}, {"file_id": file_id})
        return
    for sensor, value in GROUPED_VALUE.items():
        data = f"{sensor}/Ch_0/Data"
        yield from _zipped({"t": arrays.get(f"{data}/t"), "value": arrays.get(f"{data}/{value}")},
                           {"file_id": file_id, "sensor": sensor})


def _each(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, bytes | None]]:
    for batch in batches:
        for file_id, content in zip(batch["file_id"], batch["content"]):
            yield file_id.as_py(), content.as_py()


def scan_headers(files: DataFrame, layout: str) -> DataFrame:
    """One row per file: root group, identity attribute, groups, datasets or the error."""
    text, texts = pa.string(), pa.list_(pa.string())
    schema = pa.schema({"file_id": pa.int64(), "root_group": text, "attr_kind": text, "attr_text": text,
                        "groups": texts, "datasets": texts, "decode_error": text})

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for file_id, content in _each(batches):
            try:
                header, _ = decode(content, layout)
            except BROKEN as exc:
                header = {"decode_error": f"{type(exc).__name__}: {exc}"}
            yield pa.RecordBatch.from_pylist([{"file_id": file_id} | header], schema=schema)

    return files.select("file_id", "content").mapInArrow(rows, HEADER)


def scan_samples(files: DataFrame, layout: str) -> DataFrame:
    """Sample rows of every file that decodes; ``scan_headers`` reports the others."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for file_id, content in _each(batches):
            try:
                _, arrays = decode(content, layout)
            except BROKEN:
                continue
            yield from _samples(file_id, layout, arrays)

    return files.select("file_id", "content").mapInArrow(
        rows, GROUPED_SAMPLES if layout == "grouped" else FLAT_SAMPLES)
