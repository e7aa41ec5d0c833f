"""Snapshot stamps and clocks.

A snapshot's only time is the 14-digit ``yyyyMMddHHmmss`` stamp (UTC) in its
file name. Stamps are decoded to ``TIMESTAMP_NTZ`` wall-clock values and local
time is derived with ``convert_timezone``, so no result depends on the
session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Local clock of the monitored metropolitan area.
DEFAULT_TZ = "America/Mexico_City"

_STAMP = r"([0-9]{14})"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def derived_once(value: Column) -> Column:
    """``value`` as a column that is computed once per row, whatever filters follow.

    A filter on a plain derived column moves below it, and the derivation is then
    repeated in every place where the condition uses the column. Filters stay
    above a generated column. A projection can hold one such column.
    """
    return F.explode(F.array(value))


def file_name(path: Column | str) -> Column:
    """Text after the last ``/`` of a path."""
    return F.substring_index(_col(path), "/", -1)


def name_stamp(path: Column | str) -> Column:
    """First run of 14 digits in the file name, NULL when it has none."""
    s = F.regexp_extract(file_name(path), _STAMP, 1)
    return F.when(s != "", s)


def extract_stamp(path: Column | str) -> Column:
    """First run of 14 digits in the file name, else in the whole path, else ``''``.

    Looking at the name first means a ``rerun_<digits>`` folder does not
    override a stamped file name.
    """
    p = _col(path)
    in_name = F.regexp_extract(file_name(p), _STAMP, 1)
    return F.when(in_name != "", in_name).otherwise(F.regexp_extract(p, _STAMP, 1))


def parse_stamp(stamp: Column | str) -> Column:
    """``yyyyMMddHHmmss`` as a UTC wall-clock ``TIMESTAMP_NTZ``.

    NULL unless the text is exactly 14 digits forming a real date-time with
    seconds under 60 (month 13, 30 February and second 60 are all NULL).
    """
    s = _col(stamp)
    date = F.concat_ws("-", F.substring(s, 1, 4), F.substring(s, 5, 2), F.substring(s, 7, 2))
    time = F.concat_ws(":", F.substring(s, 9, 2), F.substring(s, 11, 2), F.substring(s, 13, 2))
    return F.when(s.rlike(r"^[0-9]{14}$"), F.concat_ws(" ", date, time).try_cast("timestamp_ntz"))


def format_iso(ts: Column | str) -> Column:
    """Whole-second timestamp as ``yyyy-MM-ddTHH:mm:ss`` with no zone suffix.

    A string cast of a ``TIMESTAMP_NTZ`` ignores the session zone, unlike
    ``date_format``.
    """
    return F.replace(_col(ts).cast("string"), F.lit(" "), F.lit("T"))


def partition_year(ts: Column | str) -> Column:
    """UTC year of the stamp: neither the folder's year nor the local year."""
    return F.year(_col(ts))


def to_local(ts: Column | str, tz: str = DEFAULT_TZ) -> Column:
    """UTC wall clock to the wall clock of ``tz`` (daylight saving included)."""
    return F.convert_timezone(F.lit("UTC"), F.lit(tz), _col(ts))


def hour_of_day(ts: Column | str) -> Column:
    """Hour 0-23 of a timestamp."""
    return F.hour(_col(ts))


def local_date(ts: Column | str, tz: str = DEFAULT_TZ) -> Column:
    """Local calendar date of a UTC wall-clock timestamp."""
    return F.to_date(to_local(ts, tz))


def stamp_hour(stamp: Column | str) -> Column:
    """Characters 9-10 of a stamp as INT, with no zone shift and no range check."""
    s = _col(stamp)
    return F.when(F.length(s) >= 10, F.substring(s, 9, 2).try_cast("int"))


def with_stamp(df: DataFrame, path: str = "file_path", out: str = "_stamp", keep: list | None = None) -> DataFrame:
    """Add the stamp text of ``extract_stamp`` as a column, evaluating each pattern once.

    The name's stamp is extracted in its own projection and the whole-path
    search runs only for lines whose name has none. Filters on the stamp or on
    what is derived from it do not run the patterns again.
    """
    cols = keep if keep is not None else df.columns
    name_digits = derived_once(F.regexp_extract(file_name(path), _STAMP, 1)).alias("_name_stamp")
    first = df.select(*cols, name_digits, F.col(path).alias("_path_for_stamp"))
    return first.select(
        *cols,
        derived_once(
            F.when(F.col("_name_stamp") != "", F.col("_name_stamp"))
            .otherwise(F.regexp_extract(F.col("_path_for_stamp"), _STAMP, 1))
        ).alias(out),
    )
