"""Cluster reports: mean curves, counts, map centre, map points and rank labels."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rushhour.operators.columns import drop_unlocated

# Map colours and legend names of the four clusters of the published run.
DEFAULT_COLORS = {0: "#ff7f0e", 1: "#d62728", 2: "#2ca02c", 3: "#1f77b4"}
DEFAULT_LEGENDS = {0: "medium/high", 1: "high", 2: "very low", 3: "medium/low"}
UNKNOWN_COLOR = "#000000"

# Names of four clusters ranked by overall congestion, highest first.
RANK_NAMES_FOUR = ("high", "medium/high", "medium/low", "very low")
RANK_COLORS_FOUR = ("#d62728", "#ff7f0e", "#1f77b4", "#2ca02c")


def cluster_profiles(labelled: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Mean of each series column per cluster, in original units, zeros included."""
    return labelled.groupBy("cluster_id").agg(*[F.avg(c).alias(c) for c in cols])


def cluster_series(labelled: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Long-form curve points: ``(cluster_id, position, label, mean, n_locations)``."""
    prof = labelled.groupBy("cluster_id").agg(
        F.count(F.lit(1)).alias("n_locations"), *[F.avg(c).alias(c) for c in cols]
    )
    points = F.array(
        *[F.struct(F.lit(i).alias("position"), F.lit(c).alias("label"), F.col(c).alias("mean")) for i, c in enumerate(cols)]
    )
    return prof.select("cluster_id", F.inline(points), "n_locations")


def cluster_count(labelled: DataFrame) -> DataFrame:
    """Number of distinct non-NULL cluster ids."""
    return labelled.agg(F.count_distinct("cluster_id").alias("n_clusters"))


def map_center(df: DataFrame) -> DataFrame:
    """Mean latitude and longitude of located rows, with their count."""
    return drop_unlocated(df).agg(
        F.avg("Coordy").alias("center_lat"), F.avg("Coordx").alias("center_lon"), F.count(F.lit(1)).alias("n_located")
    )


def _lookup(mapping: Mapping[int, str], key: str, default):
    flat = []
    for k, v in mapping.items():
        flat += [F.lit(k), F.lit(v)]
    return F.coalesce(F.try_element_at(F.create_map(*flat), F.col(key)), default)


def map_points(
    labelled: DataFrame,
    colors: Mapping[int, str] = DEFAULT_COLORS,
    legends: Mapping[int, str] = DEFAULT_LEGENDS,
) -> DataFrame:
    """Located rows with colour, legend label and popup text for a cluster map.

    Unknown clusters get ``#000000`` and the legend ``Cluster <n>``.
    """
    return drop_unlocated(labelled).select(
        "id",
        "Coordx",
        "Coordy",
        "cluster_id",
        _lookup(colors, "cluster_id", F.lit(UNKNOWN_COLOR)).alias("color"),
        _lookup(legends, "cluster_id", F.concat(F.lit("Cluster "), F.col("cluster_id").cast("string"))).alias("legend"),
        F.format_string("id: %d, Cluster: %d", F.col("id"), F.col("cluster_id")).alias("popup"),
    )


def rank_labels(labelled: DataFrame, cols: Sequence[str], names_four: Sequence[str] = RANK_NAMES_FOUR) -> DataFrame:
    """Clusters ranked by overall level (mean of all series values), highest first.

    With four clusters the ranks are named ``names_four``; otherwise
    ``rank <n>``. Naming by rank keeps legends stable across refits that
    permute the cluster numbers.
    """
    total = None
    for c in cols:
        total = F.col(c) if total is None else total + F.col(c)
    per = labelled.groupBy("cluster_id").agg(
        F.avg(total / F.lit(float(len(cols)))).alias("level"), F.count(F.lit(1)).alias("n_locations")
    )
    w = Window.orderBy(F.col("level").desc(), F.col("cluster_id"))
    ranked = per.withColumn("rank", F.row_number().over(w).cast("int")).withColumn(
        "_k", F.count(F.lit(1)).over(Window.partitionBy())
    )
    named = F.when(F.col("_k") == len(names_four), F.element_at(F.array(*[F.lit(n) for n in names_four]), F.col("rank")))
    return ranked.select(
        "cluster_id",
        "level",
        "rank",
        F.coalesce(named, F.concat(F.lit("rank "), F.col("rank").cast("string"))).alias("label"),
        "n_locations",
    )


def ranked_map_points(labelled: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Located rows with colour and legend from their cluster's congestion rank, not its number."""
    ranks = rank_labels(labelled, cols).select("cluster_id", "level", "rank", F.col("label").alias("legend"))
    named = F.col("legend").isin(list(RANK_NAMES_FOUR))
    color = F.when(named, F.element_at(F.array(*[F.lit(c) for c in RANK_COLORS_FOUR]), F.least("rank", F.lit(4)))).otherwise(UNKNOWN_COLOR)
    return drop_unlocated(labelled).join(ranks, "cluster_id").select(
        "id", "Coordx", "Coordy", "cluster_id", "level", "rank", color.alias("color"), "legend",
        F.format_string("id: %d, Cluster: %d", F.col("id"), F.col("cluster_id")).alias("popup"),
    )


def tile_pyramid(points: DataFrame, zooms: int = 14) -> DataFrame:
    """Map points grouped into web-map tiles, one row per zoom level below ``zooms`` and tile with points.

    ``points`` has ``Coordx``, ``Coordy`` (degrees), ``legend`` and ``rank``. Points beyond the square
    of the map projection are left out. Points are counted in the tiles of the finest level first; a
    coarser tile is a sum of those. ``main_legend`` is the most frequent one, ties to the smaller rank.
    """
    finest = zooms - 1
    lat = F.radians("Coordy")
    tile_x = F.floor(2.0**finest * (F.col("Coordx") + 180) / 360)
    tile_y = F.floor(2.0**finest * (1 - F.ln(F.tan(lat) + 1 / F.cos(lat)) / math.pi) / 2)
    on_map = points.where("Coordx >= -180 and Coordx < 180 and Coordy between -85.05 and 85.05")
    sums = [F.sum(c).alias(c) for c in ("n", "lon", "lat")]
    tiles = on_map.select("legend", "rank", tile_x.alias("x"), tile_y.alias("y"), F.lit(1).alias("n"), F.col("Coordx").alias("lon"), F.col("Coordy").alias("lat"))
    tiles = tiles.groupBy("x", "y", "legend", "rank").agg(*sums)
    levels = tiles.withColumn("zoom", F.explode(F.sequence(F.lit(0), F.lit(finest))))
    up = F.expr(f"{finest} - zoom")
    levels = levels.withColumns({"x": F.call_function("shiftright", "x", up), "y": F.call_function("shiftright", "y", up)})
    named = levels.groupBy("zoom", "x", "y", "legend", "rank").agg(*sums)
    return named.groupBy("zoom", F.col("x").cast("int").alias("tile_x"), F.col("y").cast("int").alias("tile_y")).agg(
        F.sum("n").alias("n_locations"),
        (F.sum("lon") / F.sum("n")).alias("center_lon"),
        (F.sum("lat") / F.sum("n")).alias("center_lat"),
        F.max_by("legend", F.struct("n", -F.col("rank"))).alias("main_legend"),
    )


def membership_changes(before: DataFrame, after: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Which locations changed their congestion rank between two labelled tables.

    Clusters are matched by their rank's label, as a refit may permute the
    numbers. One row per id of either table, the NULL id included; where a
    table lacks the id, its columns and ``changed`` are NULL.
    """

    def labelled(table: DataFrame, name: str) -> DataFrame:
        ranks = rank_labels(table, cols).select("cluster_id", "label")
        return table.join(ranks, "cluster_id").select(
            F.col("id").alias(f"id_{name}"), F.col("cluster_id").alias(f"cluster_{name}"), F.col("label").alias(f"label_{name}")
        )

    both = labelled(before, "before").join(labelled(after, "after"), F.col("id_before").eqNullSafe(F.col("id_after")), "full")
    return both.select(
        F.coalesce("id_before", "id_after").alias("id"), "cluster_before", "cluster_after", "label_before", "label_after",
        (F.col("label_before") != F.col("label_after")).alias("changed"),
    )
