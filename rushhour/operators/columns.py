"""Projections, renames and column checks shared by the jobs."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rushhour.functions.parsing import to_double
from rushhour.functions.stamps import extract_stamp, parse_stamp

# Local hours of day (America/Mexico_City) of the daily profile.
TARGET_HOURS = (7, 9, 11, 13, 15, 17, 19, 21, 23)

# Header spellings of the two coordinates, matched case-insensitively.
LONGITUDE_NAMES = ("coordx", "lon", "longitude", "longitud")
LATITUDE_NAMES = ("coordy", "lat", "latitude", "latitud")

DEFAULT_METRIC = "linear_color_weighting"
FEATURE_PREFIX = "traffic_"


def hour_column(hour: int, prefix: str = FEATURE_PREFIX) -> str:
    """Name of the profile column of a local hour: 7 -> ``traffic_07``."""
    return f"{prefix}{hour:02d}"


def feature_columns(hours: Sequence[int] = TARGET_HOURS) -> list[str]:
    return [hour_column(h) for h in hours]


def normalize_columns(df: DataFrame) -> DataFrame:
    """Rename a catalog's headers to ``id``, ``Coordx`` and ``Coordy``.

    Coordinates are matched case-insensitively against the known spellings.
    The id is the column named ``id`` in any case, else the only column whose
    name contains ``id``; anything else raises, because a wrong guess would
    silently attach coordinates to the wrong locations. Other columns keep
    their names.
    """
    cols = df.columns
    lowered = [c.lower() for c in cols]
    exact = [c for c, lc in zip(cols, lowered) if lc == "id"]
    if len(exact) == 1:
        id_col = exact[0]
    else:
        containing = [c for c, lc in zip(cols, lowered) if "id" in lc and lc not in LONGITUDE_NAMES + LATITUDE_NAMES]
        if len(containing) != 1:
            raise ValueError(f"cannot tell the id column among {cols}")
        id_col = containing[0]
    renames = {id_col: "id"}
    for target, names in (("Coordx", LONGITUDE_NAMES), ("Coordy", LATITUDE_NAMES)):
        found = [c for c, lc in zip(cols, lowered) if lc in names]
        if len(found) > 1:
            raise ValueError(f"several {target} columns among {cols}")
        if found:
            renames[found[0]] = target
    return df.select([F.col(f"`{c}`").alias(renames.get(c, c)) for c in cols])


def keep_columns(df: DataFrame, names: Iterable[str]) -> DataFrame:
    """The listed columns that exist, in table order."""
    wanted = set(names)
    return df.select([c for c in df.columns if c in wanted])


def select_features(df: DataFrame, keep: Sequence[str] = (), prefix: str = FEATURE_PREFIX) -> tuple[DataFrame, list[str]]:
    """Keep ``keep`` plus the series columns found by prefix, in table order.

    Raises ``ValueError`` when there is no series column.
    """
    feats = [c for c in df.columns if c.startswith(prefix)]
    if not feats:
        raise ValueError(f"no {prefix}* feature columns in {df.columns}")
    return df.select(*keep, *feats), feats


def require_columns(df: DataFrame, names: Iterable[str], what: str = "column") -> None:
    missing = [n for n in names if n not in df.columns]
    if missing:
        raise ValueError(f"missing {what} {missing}; have {df.columns}")


def with_metric(df: DataFrame, metric: str = DEFAULT_METRIC, name: str = "traffic_value") -> DataFrame:
    """Add the chosen measure as a finite DOUBLE; unparsable text becomes NULL.

    Raises ``ValueError`` when the measure column is absent.
    """
    require_columns(df, [metric], "metric column")
    return df.withColumn(name, to_double(metric))


def ensure_timestamp(df: DataFrame, ts: str = "datatime_ts", stamp: str = "datatime") -> DataFrame:
    """Keep ``datatime_ts`` if present, else decode it from the ``datatime`` stamp."""
    if ts in df.columns:
        return df
    if stamp in df.columns:
        return df.withColumn(ts, parse_stamp(stamp))
    require_columns(df, ["file_path"], "stamp source")
    return df.withColumn(ts, parse_stamp(extract_stamp("file_path")))


def filter_hours(df: DataFrame, hours: Sequence[int] = TARGET_HOURS, col: str = "hour_mx") -> DataFrame:
    """Rows whose hour is one of ``hours``; NULL hours go."""
    return df.where(F.col(col).isin(list(hours)))


def rename_hour_columns(df: DataFrame, hours: Sequence[int] = TARGET_HOURS) -> DataFrame:
    """Pivoted hour columns ``"7"`` -> ``traffic_07``, for those present."""
    mapping = {str(h): hour_column(h) for h in hours if str(h) in df.columns}
    return df.withColumnsRenamed(mapping)


def fill_missing(df: DataFrame, cols: Sequence[str], value: float = 0.0) -> DataFrame:
    """NULL and NaN become ``value`` in the given columns only.

    A location never seen at an hour then counts as zero congestion there,
    which also lowers cluster means; coordinates are left as they are.
    """
    return df.withColumns(
        {c: F.when(F.col(c).isNull() | F.isnan(c), F.lit(value)).otherwise(F.col(c).cast("double")) for c in cols}
    )


def drop_unlocated(df: DataFrame) -> DataFrame:
    """Rows with both coordinates present."""
    return df.where(F.col("Coordx").isNotNull() & F.col("Coordy").isNotNull())


def preview(df: DataFrame, n: int = 10, order_by: Sequence[str] = ()) -> DataFrame:
    """The first ``n`` rows, after an ascending sort with NULLs first when ``order_by`` is given.

    A sort followed by a limit runs as a per-task top-n and a merge, never a
    full sort.
    """
    if order_by:
        df = df.orderBy(*[F.col(c).asc_nulls_first() for c in order_by])
    return df.limit(n)
