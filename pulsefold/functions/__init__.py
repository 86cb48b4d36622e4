"""Column functions: time bucketing, rounding, identifiers and names."""

from pulsefold.functions.identity import resolve_device_id, resolve_pin
from pulsefold.functions.numeric import (
    nan_to_null,
    round_2dp,
    round_to_long,
    truncate_to_long,
)
from pulsefold.functions.paths import (
    base_name,
    file_stem,
    flat_accepts,
    flat_output_path,
    grouped_accepts,
    grouped_output_path,
    path_identity,
)
from pulsefold.functions.time import (
    epoch_to_timestamp,
    floor_minute,
    hour_label,
    hour_stamp,
    iso_minute,
    minute_of,
    valid_time,
)

__all__ = [
    "base_name", "epoch_to_timestamp", "file_stem", "flat_accepts",
    "flat_output_path", "floor_minute", "grouped_accepts",
    "grouped_output_path", "hour_label", "hour_stamp", "iso_minute",
    "minute_of", "nan_to_null", "path_identity", "resolve_device_id",
    "resolve_pin", "round_2dp", "round_to_long", "truncate_to_long",
    "valid_time",
]
