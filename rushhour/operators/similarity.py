"""Exact similarity search between location profiles without forming all pairs.

About the square root of the points serve as pivots, and every point belongs to its nearest one.
The triangle inequality, over all dimensions, then tells which groups can hold a point within a
given distance of a query; only those are joined with it. Pivots follow the density of the points,
so a group holds about as many points as there are groups, and the compared share falls as the
table grows.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rushhour.sources.tables import materialize

ROWS_AT_ONCE = 512
# Bounds are this much wider than computed, which covers rounding.
SLACK = 1e-6


def _distance(a: str, b: str, n: int) -> Column:
    total = F.lit(0.0)
    for i in range(n):
        d = F.col(a)[i] - F.col(b)[i]
        total = total + d * d
    return F.sqrt(total)


def _to_pivots(vecs: pd.Series, pivots: np.ndarray) -> np.ndarray:
    rows = np.stack(vecs.to_numpy())
    squares = (rows**2).sum(1)[:, None] + (pivots**2).sum(1)[None] - 2 * rows @ pivots.T
    return np.sqrt(np.maximum(squares, 0))


@dataclass(frozen=True)
class PivotIndex:
    """Points with the number of their nearest pivot (``home``), and what each pivot's group looks like.

    ``reach`` is the distance from a pivot to the farthest point of its group, ``size`` the sum of
    the group's ``weight``; both have one entry per pivot, like ``pivots`` itself.
    """

    points: DataFrame
    pivots: np.ndarray
    reach: np.ndarray
    size: np.ndarray

    def _groups(self, choose: Callable[[np.ndarray, np.ndarray], list[np.ndarray]], *inputs: str) -> Column:
        pivots = self.pivots

        def probe(vecs: pd.Series, within: pd.Series) -> pd.Series:
            found = []
            for i in range(0, len(vecs), ROWS_AT_ONCE):
                part = slice(i, i + ROWS_AT_ONCE)
                found += choose(_to_pivots(vecs.iloc[part], pivots), within.iloc[part].to_numpy(float))
            return pd.Series(found, dtype=object)

        return F.explode(F.pandas_udf(probe, "array<int>")(*inputs))

    def close_groups(self, vec: str, wanted: str) -> Column:
        """The groups nearest to ``vec``, as many as it takes to hold ``wanted`` points."""
        size = self.size

        def choose(apart: np.ndarray, count: np.ndarray) -> list[np.ndarray]:
            order = np.argsort(apart, axis=1)
            before = np.cumsum(size[order], axis=1) - size[order]
            return [o[b < c] for o, b, c in zip(order, before, count)]

        return self._groups(choose, vec, wanted)

    def groups_within(self, vec: str, distance: str) -> Column:
        """Every group that may hold a point within ``distance`` of ``vec``."""
        reach = self.reach

        def choose(apart: np.ndarray, within: np.ndarray) -> list[np.ndarray]:
            nearest = np.maximum(apart - reach, (apart - apart.min(axis=1, keepdims=True)) / 2)
            return [np.flatnonzero(row) for row in nearest <= within[:, None] + SLACK]

        return self._groups(choose, vec, distance)


def pivot_index(points: DataFrame) -> PivotIndex | None:
    """Index ``points`` (``vec``, ``weight`` and any other columns); None for an empty table.

    Only the pivots and one summary row for each reach the driver.
    """
    n_pivots = math.ceil(math.sqrt(points.count()))
    if not n_pivots:
        return None
    chosen = points.select("vec").orderBy(F.xxhash64("vec"), "vec").limit(n_pivots).collect()
    pivots = np.unique(np.array([r["vec"] for r in chosen], float), axis=0)

    def nearest(vecs: pd.Series) -> pd.DataFrame:
        parts = [_to_pivots(vecs.iloc[i : i + ROWS_AT_ONCE], pivots) for i in range(0, len(vecs), ROWS_AT_ONCE)]
        return pd.DataFrame({"home": np.concatenate([p.argmin(1) for p in parts]), "apart": np.concatenate([p.min(1) for p in parts])})

    homed = points.withColumn("_near", F.pandas_udf(nearest, "home int, apart double")("vec"))
    homed = materialize(points.sparkSession, homed.select(*points.columns, "_near.*"), "pivot_index")
    reach, size = np.zeros(len(pivots)), np.zeros(len(pivots))
    for home, far, total in homed.groupBy("home").agg(F.max("apart"), F.sum("weight")).collect():
        reach[home], size[home] = far, total
    return PivotIndex(homed.drop("apart"), pivots, reach, size)


def pairs_within_bound(asked: DataFrame, there: DataFrame, n_dims: int) -> DataFrame:
    """``(shape, distance, ids)``: the points of each asked ``home`` that lie at most ``bound`` from ``vec``.

    A group that may hold a near point holds many far ones, which go here, before anything is sorted.
    """
    pairs = asked.join(there, "home").select("shape", "bound", _distance("vec", "other", n_dims).alias("distance"), "ids")
    return pairs.where(F.col("distance") <= F.col("bound")).select("shape", "distance", "ids")


def nearest_neighbors(points: DataFrame, n_dims: int, k: int = 5) -> DataFrame:
    """The ``k`` nearest other points of every point (Euclidean), ties by smaller id.

    ``points`` has ``id`` (non-NULL, unique) and ``vec`` (``ARRAY<DOUBLE>`` of length ``n_dims``).
    Points with one and the same vector are searched once, and only their ``k + 1`` smallest ids can
    be anyone's neighbours, so a crowd of equal profiles costs no more than one. A first search in
    the closest groups bounds how far the neighbours can be; the second covers every group within it.
    Returns ``(id, rank, neighbor_id, distance)``, fewer ranks where there are fewer points.
    """
    spark = points.sparkSession
    nth = F.row_number().over(Window.partitionBy("vec").orderBy("id"))
    first = points.select("id", "vec", nth.alias("nth")).where(F.col("nth") <= k + 1)
    shapes = first.groupBy("vec").agg(F.collect_list("id").alias("ids"), F.count("*").alias("weight"))
    index = pivot_index(materialize(spark, shapes.withColumn("shape", F.array_min("ids")), "neighbor_shapes"))
    if index is None:
        return spark.createDataFrame([], "id INT, rank INT, neighbor_id INT, distance DOUBLE")
    there = index.points.select("home", F.col("vec").alias("other"), "ids")

    def search(asked: DataFrame, groups: Column) -> DataFrame:
        pairs = pairs_within_bound(asked.select("shape", "vec", "bound", groups.alias("home")), there, n_dims)
        found = pairs.select("shape", "distance", F.explode("ids").alias("neighbor_id"))
        rank = F.row_number().over(Window.partitionBy("shape").orderBy("distance", "neighbor_id"))
        return found.withColumn("rank", rank).where(F.col("rank") <= k + 1)

    anywhere = index.points.withColumns({"wanted": F.lit(k + 1), "bound": F.lit(float("inf"))})
    close = search(anywhere, index.close_groups("vec", "wanted")).groupBy("shape")
    farthest = F.when(F.count("*") > k, F.max("distance")).otherwise(float("inf"))
    bounds = materialize(spark, close.agg(farthest.alias("bound")), "neighbor_bounds")
    # A small table comes in one piece, but is compared with a large part of itself: as many tasks as groups share that.
    asked = index.points.join(bounds, "shape").repartition(len(index.pivots))
    near = search(asked, index.groups_within("vec", "bound")).groupBy("shape").agg(
        F.array_sort(F.collect_list(F.struct("distance", "neighbor_id"))).alias("near")
    )
    answers = index.points.select("shape", "vec").join(near, "shape").select("vec", "near")
    others = F.slice(F.filter("near", lambda other: other["neighbor_id"] != F.col("id")), 1, k)
    ranked = points.join(answers, "vec").select("id", F.posexplode(others).alias("at", "other"))
    return ranked.select("id", (F.col("at") + 1).alias("rank"), "other.neighbor_id", "other.distance")


def correlated_pairs(points: DataFrame, min_r: float = 0.98) -> DataFrame:
    """All pairs ``id_a < id_b`` whose vectors have Pearson correlation at least ``min_r``.

    Each non-constant vector is centred and scaled to unit length; then the
    correlation is their dot product and ``r >= min_r`` is a Euclidean range
    ``sqrt(2 - 2 min_r)``, searched through the pivots. Constant vectors have
    no correlation and take no part.
    """
    size = F.size("x")
    mean = F.aggregate("x", F.lit(0.0), lambda acc, v: acc + v) / size
    centred = F.transform("x", lambda v: v - mean)
    norm = F.sqrt(F.aggregate(centred, F.lit(0.0), lambda acc, v: acc + v * v))
    unit = points.where(F.array_max("x") > F.array_min("x")).select(
        "id", F.transform(centred, lambda v: F.try_divide(v, norm)).alias("vec"), F.lit(1).alias("weight")
    )
    index = pivot_index(unit)
    if index is None:
        return points.sparkSession.createDataFrame([], "id_a INT, id_b INT, r DOUBLE")
    asked = index.points.withColumn("within", F.lit(math.sqrt(max(2.0 - 2.0 * min_r, 0.0))))
    asked = asked.select(F.col("id").alias("id_a"), F.col("vec").alias("a"), index.groups_within("vec", "within").alias("home"))
    pairs = asked.join(index.points.select("home", F.col("id").alias("id_b"), F.col("vec").alias("b")), "home").where("id_a < id_b")
    dot = F.aggregate(F.zip_with("a", "b", lambda a, b: a * b), F.lit(0.0), lambda acc, v: acc + v)
    return pairs.select("id_a", "id_b", dot.alias("r")).where(F.col("r") >= F.lit(min_r))
