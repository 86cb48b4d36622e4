"""File-name rules: which objects a job accepts and where documents go."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from pulsefold.functions.time import hour_stamp


def grouped_accepts(path: Column) -> Column:
    """Grouped files end in .h5 or .hdf5 in any case; the path is not trimmed."""
    low = F.lower(path)
    return F.coalesce(low.endswith(".h5") | low.endswith(".hdf5"), F.lit(False))


def flat_accepts(path: Column) -> Column:
    """Flat files end in lower-case .hdf5 exactly."""
    return F.coalesce(path.endswith(".hdf5"), F.lit(False))


def base_name(path: Column) -> Column:
    """Text after the last '/'."""
    return F.regexp_extract(path, r"([^/]*)$", 1)


def file_stem(name: Column) -> Column:
    """A file name minus its last '.suffix'; leading dots start no suffix."""
    return F.regexp_replace(name, r"(?s)^(\.*[^.].*)\.[^.]*$", "$1")


def grouped_output_path(out_dir: str, pwid: Column, first_minute: Column,
                        path: Column) -> Column:
    """``<out>/<pwid>_<yyyyMMdd-HH0000>_<stem>.json``."""
    return F.concat(F.lit(out_dir.rstrip("/") + "/"), pwid, F.lit("_"),
                    hour_stamp(first_minute), F.lit("_"),
                    file_stem(base_name(path)), F.lit(".json"))


def named_output_path(output: Column, pwid: Column, first_minute: Column) -> Column:
    """A requested output path with ``<pwid>_<yyyyMMdd-HH0000>_`` before its file name."""
    return F.concat(F.regexp_extract(output, r"(?s)^(.*/)?", 1), pwid, F.lit("_"),
                    hour_stamp(first_minute), F.lit("_"), base_name(output))


def flat_output_path(out_dir: str, path: Column) -> Column:
    """``<out>/<base name with every .hdf5 replaced by .json>``."""
    return F.concat(F.lit(out_dir.rstrip("/") + "/"),
                    F.replace(base_name(path), F.lit(".hdf5"), F.lit(".json")))


def path_identity(path: Column, run_ts: Column) -> Column:
    """Participant id and document name derived from a storage path.

    The path is stripped of surrounding white space and split on '/', keeping
    empty parts.  With at least five parts a/b/c/d/e (the last five), the id
    is the text after d's last ':' and the name is
    ``a-b-<d with ':' as '-'>_<stem of e>.json``.  Shorter paths get the id
    ``InvalidPINfolder`` and a name stamped with ``run_ts``.
    Returns ``struct<id: string, name: string>``.
    """
    clean = F.regexp_replace(path, r"^\s+|\s+$", "")
    parts = F.split(clean, "/", -1)
    n = F.size(parts)

    def part(k: int) -> Column:  # k-th part counted from the end, 1-based
        return F.try_element_at(parts, F.lit(-k))

    stem = file_stem(part(1))
    d = part(2)
    long_id = F.substring_index(d, ":", -1)
    long_name = F.concat(part(5), F.lit("-"), part(4), F.lit("-"),
                         F.translate(d, ":", "-"), F.lit("_"), stem, F.lit(".json"))
    short_name = F.concat(F.date_format(run_ts, "yyyyMMdd_HHmmss"), F.lit("_"),
                          stem, F.lit(".json"))
    is_long = n >= F.lit(5)
    return F.struct(
        F.when(is_long, long_id).otherwise(F.lit("InvalidPINfolder")).alias("id"),
        F.when(is_long, long_name).otherwise(short_name).alias("name"),
    )
