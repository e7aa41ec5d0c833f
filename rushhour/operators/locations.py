"""Location catalogs: normalisation, consolidation and the join to readings."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rushhour.functions.parsing import to_double, to_int
from rushhour.operators.columns import keep_columns, normalize_columns

# Catalog rows are (int, double, double); rows times this is a safe upper bound
# of the broadcast hash table a consolidated catalog needs.
BYTES_PER_LOCATION = 64
DEFAULT_BROADCAST_BYTES = 256 * 1024 * 1024


def union_strict(*dfs: DataFrame) -> DataFrame:
    """Bag union by column name; raises when the column sets differ."""
    first = set(dfs[0].columns)
    for d in dfs[1:]:
        if set(d.columns) != first:
            raise ValueError(f"column sets differ: {sorted(first)} vs {sorted(d.columns)}")
    return reduce(lambda a, b: a.unionByName(b), dfs)


def union_evolving(*dfs: DataFrame) -> DataFrame:
    """Bag union by column name; a column missing on one side becomes NULL."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs)


def normalize_catalog(df: DataFrame, source: int | None = None) -> DataFrame:
    """One catalog as ``(source, id INT, Coordx DOUBLE, Coordy DOUBLE)``.

    Headers are renamed before any union, so catalogs that spell the
    coordinates differently line up. Coordinates are parsed leniently (empty,
    comma decimals and junk give NULL); ids outside the INT range give NULL.
    Street names and other columns are dropped.
    """
    norm = keep_columns(normalize_columns(df), ["id", "Coordx", "Coordy"])
    cols = [
        to_int("id").alias("id"),
        (to_double("Coordx") if "Coordx" in norm.columns else F.lit(None).cast("double")).alias("Coordx"),
        (to_double("Coordy") if "Coordy" in norm.columns else F.lit(None).cast("double")).alias("Coordy"),
    ]
    if source is not None:
        cols.insert(0, F.lit(source).cast("int").alias("source"))
    return norm.select(*cols)


def normalize_catalogs(catalogs: Sequence[DataFrame], sources: Sequence[int] | None = None) -> DataFrame:
    """All catalog rows in one typed shape, tagged with their source (priority order)."""
    sources = list(sources) if sources is not None else list(range(len(catalogs)))
    return union_evolving(*[normalize_catalog(c, s) for c, s in zip(catalogs, sources)])


def consolidate(normalized: DataFrame, key: str = "id", cols: Sequence[str] = ("Coordx", "Coordy"), priority: str = "source") -> DataFrame:
    """One row per non-NULL key holding, per column separately, the first non-NULL value.

    "First" means the source with the smallest ``priority``, then the smaller
    value, so the result never depends on row order or partitioning. A row
    may mix a longitude from one source with a latitude from another.
    """
    aggs = [
        F.min(F.when(F.col(c).isNotNull(), F.struct(F.col(priority).alias("p"), F.col(c).alias("v"))))["v"].alias(c)
        for c in cols
    ]
    return normalized.where(F.col(key).isNotNull()).groupBy(key).agg(*aggs)


def consolidate_catalogs(catalogs: Sequence[DataFrame]) -> DataFrame:
    """The catalogs, earlier ones first in priority, as one ``(id, Coordx, Coordy)`` per id."""
    return consolidate(normalize_catalogs(catalogs))


def catalog_presence(catalogs: Sequence[DataFrame], sources: Sequence[int]) -> DataFrame:
    """Per id, whether each catalog lists it: columns ``in_<source>``."""
    norm = normalize_catalogs(catalogs, sources).where(F.col("id").isNotNull())
    return norm.groupBy("id").agg(
        *[F.max(F.col("source") == s).alias(f"in_{s}") for s in sources]
    )


def broadcast_if_small(
    small: DataFrame, max_bytes: int = DEFAULT_BROADCAST_BYTES, bytes_per_row: int = BYTES_PER_LOCATION
) -> DataFrame:
    """``small`` with a broadcast hint only when its row count proves it fits.

    Beyond the bound the join stays a shuffle join; adaptive execution then
    splits the partitions of hot keys.
    """
    n = small.count()
    return F.broadcast(small) if n * bytes_per_row <= max_bytes else small


def attach_locations(readings: DataFrame, locations: DataFrame, on: str = "id", max_broadcast_bytes: int = DEFAULT_BROADCAST_BYTES) -> DataFrame:
    """Left join of readings to one coordinate pair per id.

    Many-to-one: the row count never changes, and lines with an unknown or
    NULL id stay with NULL coordinates. The catalog side is broadcast only
    behind a size check.
    """
    return readings.join(broadcast_if_small(locations, max_broadcast_bytes), on=on, how="left")
