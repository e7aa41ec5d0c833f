import math

import random

import pytest

from rushhour.operators import clustering as cl
from rushhour.operators.reports import cluster_series, map_points, rank_labels, tile_pyramid


def test_standardize_uses_sample_deviation_and_zero_for_constants(spark):
    df = spark.createDataFrame([(1.0, 5.0), (2.0, 5.0), (6.0, 5.0), (6.0, 5.0)], "a double, b double")
    z = [tuple(round(x, 4) for x in r) for r in cl.standardize_columns(df, ["a", "b"]).select("z_a", "z_b").collect()]
    assert z == [(-1.0456, 0.0), (-0.6654, 0.0), (0.8555, 0.0), (0.8555, 0.0)]


def test_single_row_standardizes_to_zero(spark):
    df = spark.createDataFrame([(3.0,)], "a double")
    assert cl.standardize_columns(df, ["a"]).first().z_a == 0.0


def test_fill_missing_zero_fills_features_only(spark):
    from rushhour.operators.columns import fill_missing

    df = spark.createDataFrame([(None, float("nan"), None)], "a double, b double, Coordx double")
    r = fill_missing(df, ["a", "b"]).first()
    assert (r.a, r.b, r.Coordx) == (0.0, 0.0, None)


def test_kmeans_recovers_separated_groups(spark):
    rng = random.Random(3)
    centres = [(0, 0), (10, 0), (0, 10), (10, 10)]
    rows = [(i, c[0] + rng.gauss(0, 0.3), c[1] + rng.gauss(0, 0.3), g) for i, (g, c) in enumerate((g, centres[g]) for g in [k % 4 for k in range(200)])]
    df = spark.createDataFrame(rows, "id int, z_a double, z_b double, g int")
    model = cl.fit_kmeans(df, ["z_a", "z_b"], k=4, seed=42)
    lab = cl.assign_clusters(df, ["z_a", "z_b"], [list(c) for c in model.clusterCenters()])
    pairs = lab.select("g", "cluster_id").distinct().collect()
    assert len(pairs) == 4 and len({p.g for p in pairs}) == 4 and len({p.cluster_id for p in pairs}) == 4


def test_kmeans_with_k_one_fails(spark):
    df = spark.createDataFrame([(1, 0.0), (2, 1.0)], "id int, z_a double")
    with pytest.raises(Exception):
        cl.fit_kmeans(df, ["z_a"], k=1)


def test_kmeans_with_too_few_points_returns_fewer_centres(spark):
    df = spark.createDataFrame([(1, 0.0), (2, 1.0), (3, 5.0)], "id int, z_a double")
    assert len(cl.fit_kmeans(df, ["z_a"], k=4).clusterCenters()) <= 3


def test_nearest_centre_ties_go_to_smaller_number(spark):
    df = spark.createDataFrame([(1, 0.5)], "id int, z_a double")
    r = cl.assign_clusters(df, ["z_a"], [[1.0], [0.0]]).first()
    assert (r.cluster_id, r.distance) == (0, 0.5)


def test_reports(spark):
    df = spark.createDataFrame(
        [(1, -103.0, 20.0, 0, 1.0, 3.0), (2, None, 20.0, 0, 3.0, 5.0), (3, -104.0, 21.0, 7, 0.0, 0.0)],
        "id int, Coordx double, Coordy double, cluster_id int, traffic_07 double, traffic_09 double",
    )
    s = {(r.cluster_id, r.position): (r.label, r.mean, r.n_locations) for r in cluster_series(df, ["traffic_07", "traffic_09"]).collect()}
    assert s[(0, 0)] == ("traffic_07", 2.0, 2) and s[(0, 1)] == ("traffic_09", 4.0, 2)
    pts = {r.id: (r.color, r.legend, r.popup) for r in map_points(df).collect()}
    assert pts == {1: ("#ff7f0e", "medium/high", "id: 1, Cluster: 0"), 3: ("#000000", "Cluster 7", "id: 3, Cluster: 7")}
    ranks = {r.cluster_id: (r.rank, r.label) for r in rank_labels(df, ["traffic_07", "traffic_09"]).collect()}
    assert ranks == {0: (1, "rank 1"), 7: (2, "rank 2")}


def test_tile_pyramid(spark):
    rows = [(-103.0, 20.0, "high", 1), (-103.0, 20.0, "very low", 4), (-102.9, 20.1, "very low", 4), (10.0, -50.0, "high", 1), (5.0, 89.0, "high", 1), (180.0, 0.0, "high", 1), (None, 1.0, "high", 1)]
    points = spark.createDataFrame(rows, "Coordx double, Coordy double, legend string, rank int")
    tiles = tile_pyramid(points).collect()
    want = {}
    for x, y, legend, rank in rows[:4]:
        p = math.radians(y)
        for z in range(14):
            tile = (z, math.floor(2**z * (x + 180) / 360), math.floor(2**z * (1 - math.log(math.tan(p) + 1 / math.cos(p)) / math.pi) / 2))
            want.setdefault(tile, []).append((x, y, legend, rank))
    assert {(t.zoom, t.tile_x, t.tile_y): t.n_locations for t in tiles} == {k: len(v) for k, v in want.items()}
    top = next(t for t in tiles if t.zoom == 0)
    assert (round(top.center_lon, 9), round(top.center_lat, 9), top.main_legend) == (-74.725, 2.525, "high")
