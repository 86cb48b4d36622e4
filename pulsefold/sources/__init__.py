"""Readers for the decoded landing tables and the HDF5 file scans."""

from pulsefold.sources.tables import (
    read_flat_samples,
    read_grouped_samples,
    read_landing_files,
    read_recordings,
    read_table,
)

__all__ = [
    "read_flat_samples",
    "read_grouped_samples",
    "read_landing_files",
    "read_recordings",
    "read_table",
]
