"""Column-level functions: lenient casts, file-name stamps, paths and clocks."""

from rushhour.functions.parsing import to_double, to_int, NUMBER_TEXT
from rushhour.functions.stamps import (
    DEFAULT_TZ,
    extract_stamp,
    file_name,
    format_iso,
    hour_of_day,
    local_date,
    name_stamp,
    parse_stamp,
    partition_year,
    stamp_hour,
    to_local,
)

__all__ = [
    "NUMBER_TEXT",
    "DEFAULT_TZ",
    "to_double",
    "to_int",
    "extract_stamp",
    "file_name",
    "format_iso",
    "hour_of_day",
    "local_date",
    "name_stamp",
    "parse_stamp",
    "partition_year",
    "stamp_hour",
    "to_local",
]
