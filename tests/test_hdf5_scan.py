"""Decoding stored HDF5 files: arrays of unequal length, and files that are broken."""

import os

import numpy as np
import pyarrow.parquet as pq
import pytest

from pulsefold.sources.hdf5 import StoredFile, _zipped, decode, scan_headers, scan_samples
from tests.conftest import data_root


@pytest.fixture(scope="module")
def good_file():
    files = pq.read_table(os.path.join(data_root(), "sf0.001", "stored_files.parquet")).to_pylist()
    for f in files:
        if f["layout"] == "flat":
            try:
                return f["content"], decode(f["content"], "flat")
            except ValueError:
                continue
    pytest.fail("no readable file")


def test_short_arrays_end_in_nulls_and_keep_nan():
    rows, = _zipped({"t": np.array([1.0, np.nan, 3.0]), "value": np.array([5.0]), "none": None}, {"file_id": 1})
    assert rows["t"].null_count == 0 and np.isnan(rows["t"][1].as_py())
    assert rows["value"].to_pylist() == [5.0, None, None]
    assert rows["none"].null_count == 3


def test_broken_files_are_reported_and_harm_no_other(spark, good_file):
    content, (_, arrays) = good_file
    # Made up for the test: the same file whole, cut short, overwritten at its start and at its root group, and empty.
    root = StoredFile(content).root
    files = [(1, content), (2, content[:len(content) // 2]), (3, b"\0" * 16 + content[16:]), (4, b""), (5, None),
             (6, content[:root] + b"\xff" * 16 + content[root + 16:])]
    df = spark.createDataFrame([(i, None if c is None else bytearray(c)) for i, c in files], "file_id long, content binary")
    heads = {r.file_id: r for r in scan_headers(df, "flat").collect()}
    assert heads[1].decode_error is None
    assert all(heads[i].decode_error for i in (2, 3, 4, 5, 6))
    samples = scan_samples(df, "flat").collect()
    assert {r.file_id for r in samples} == {1}
    assert len(samples) == max(map(len, arrays.values()))


def test_an_index_that_leads_back_to_itself_is_an_error(good_file):
    content = bytearray(good_file[0])
    tree = content.index(b"TREE")
    content[tree + 32:tree + 40] = tree.to_bytes(8, "little")  # made up for the test: the first child is the block itself
    with pytest.raises(ValueError, match="back to itself"):
        decode(bytes(content), "flat")
