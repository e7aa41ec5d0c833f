import math
import random

from pyspark.sql import functions as F

from rushhour.operators.similarity import correlated_pairs, nearest_neighbors, pairs_within_bound, pivot_index


def _points(n, dims, seed):
    rng = random.Random(seed)
    pts = []
    for i in range(n):
        base = rng.choice([0.0, 3.0, -2.0])
        pts.append((i * 3 + 1, [base + rng.gauss(0, 1) for _ in range(dims)]))
    pts.append((10_000, list(pts[0][1])))  # an exact copy of another profile
    pts.append((10_001, [0.0] * dims))
    pts.append((10_002, [0.0] * dims))  # a tie at distance 0
    return pts


def test_nearest_neighbors_equal_brute_force(spark):
    pts = _points(120, 9, 5)
    df = spark.createDataFrame(pts, "id int, vec array<double>")
    got = sorted((r.id, r.rank, r.neighbor_id, round(r.distance, 9)) for r in nearest_neighbors(df, 9, k=5).collect())
    want = []
    for a, va in pts:
        ds = sorted((math.dist(va, vb), b) for b, vb in pts if b != a)
        want += [(a, i + 1, b, round(d, 9)) for i, (d, b) in enumerate(ds[:5])]
    assert got == sorted(want)


def test_nearest_neighbors_with_few_points(spark):
    df = spark.createDataFrame([(1, [0.0, 0.0]), (2, [1.0, 1.0])], "id int, vec array<double>")
    got = sorted((r.id, r.rank, r.neighbor_id) for r in nearest_neighbors(df, 2, k=5).collect())
    assert got == [(1, 1, 2), (2, 1, 1)]


def _pearson(x, y):
    mx, my = sum(x) / len(x), sum(y) / len(y)
    cx, cy = [a - mx for a in x], [b - my for b in y]
    return sum(a * b for a, b in zip(cx, cy)) / math.sqrt(sum(a * a for a in cx) * sum(b * b for b in cy))


def test_correlated_pairs_equal_brute_force(spark):
    rng = random.Random(11)
    shapes = [[rng.random() for _ in range(9)] for _ in range(4)]
    rows = []
    for i in range(150):
        s = shapes[i % 4]
        scale, shift = rng.uniform(0.5, 3), rng.uniform(-1, 1)
        rows.append((i, [scale * v + shift + rng.gauss(0, 0.02) for v in s]))
    rows.append((500, [0.3] * 9))  # constant: no correlation
    df = spark.createDataFrame(rows, "id int, x array<double>")
    got = sorted((r.id_a, r.id_b) for r in correlated_pairs(df, 0.98).collect())
    want = sorted(
        (a, b)
        for a, xa in rows
        for b, xb in rows
        if a < b and max(xa) > min(xa) and max(xb) > min(xb) and _pearson(xa, xb) >= 0.98
    )
    assert got == want and len(want) > 0


def test_crowd_of_equal_profiles(spark):
    pts = [(i, [1.0, 2.0]) for i in range(40)] + [(100, [1.0, 2.5]), (101, [9.0, 9.0])]
    df = spark.createDataFrame(pts, "id int, vec array<double>")
    got = {}
    for r in nearest_neighbors(df, 2, k=3).orderBy("id", "rank").collect():
        got.setdefault(r.id, []).append(r.neighbor_id)
    assert got[0] == [1, 2, 3] and got[2] == [0, 1, 3] and got[39] == got[100] == [0, 1, 2]
    assert got[101] == [100, 0, 1]
    assert nearest_neighbors(df.limit(0), 2).count() == 0


def test_compared_share_falls_as_points_grow(spark):
    def share(n):
        rng = random.Random(3)
        centres = [[rng.gauss(0, 3) for _ in range(9)] for _ in range(40)]
        pts = [(i, [c + rng.gauss(0, 0.3) for c in rng.choice(centres)], 1) for i in range(n)]
        index = pivot_index(spark.createDataFrame(pts, "id int, vec array<double>, weight int"))
        asked = index.points.withColumn("within", F.lit(0.5)).select(index.groups_within("vec", "within").alias("home"))
        return asked.join(index.points.select("home"), "home").count() / n**2

    small, large = share(100), share(3000)
    assert large < small / 2 and large < 0.1


def test_far_points_of_a_group_are_not_ranked(spark):
    asked = spark.createDataFrame([(1, [0.0], 1.0, 0)], "shape int, vec array<double>, bound double, home int")
    there = spark.createDataFrame([(0, [float(i)], [i]) for i in range(50)], "home int, other array<double>, ids array<int>")
    assert sorted(r.ids[0] for r in pairs_within_bound(asked, there, 1).collect()) == [0, 1]
