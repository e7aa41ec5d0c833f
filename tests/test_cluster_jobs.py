"""What clusterings promise, whatever the numbers of their clusters: checked on the stored tables."""

import math

import numpy as np
import pytest

from rushhour.operators.columns import ensure_timestamp, select_features, with_metric
from rushhour.plans import clusters, profiles
from rushhour.plans.runner import run_layers
from rushhour.sources.tables import Inputs

FEATURES = clusters.FEATURES


@pytest.fixture(scope="module")
def tables(data_root):
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="module")
def gold(spark, tables):
    return {r.id: r for r in profiles.gold_profile(spark, tables).collect()}


def _standardized(rows):
    x = np.array([[r[c] or 0.0 for c in FEATURES] for r in rows])
    spread = x.std(axis=0, ddof=1)
    return np.divide(x - x.mean(axis=0), spread, out=np.zeros_like(x), where=spread > 0)


def _nearest_own_mean(z, labels):
    means = {k: z[labels == k].mean(axis=0) for k in set(labels)}
    own = np.array([np.linalg.norm(v - means[k]) for v, k in zip(z, labels)])
    return np.mean([all(d <= np.linalg.norm(v - m) + 1e-9 for m in means.values()) for v, d in zip(z, own)])


def test_labelled_table(spark, tables, gold):
    rows = clusters.cluster_job(spark, tables).collect()
    assert {r.id for r in rows} == set(gold) and len(rows) == len(gold)
    for r in rows:
        assert (r.Coordx, r.Coordy) == (gold[r.id].Coordx, gold[r.id].Coordy)
        assert all(math.isclose(r[c], gold[r.id][c] or 0.0, abs_tol=1e-12) for c in FEATURES)
    labels = np.array([r.cluster_id for r in rows])
    assert set(labels) <= {0, 1, 2, 3} and _nearest_own_mean(_standardized(rows), labels) >= 0.99


def test_fitted_centres(spark, tables, gold):
    fitted = sorted(clusters.kmeans_fit(spark, tables).collect(), key=lambda r: r.cluster_id)
    centres, z = np.array([r.center for r in fitted]), _standardized(list(gold.values()))
    assert len(centres) <= 4 and len({tuple(c) for c in centres}) == len(centres)
    assert (centres >= z.min(axis=0) - 1e-9).all() and (centres <= z.max(axis=0) + 1e-9).all()
    distances = ((z[:, None] - centres[None]) ** 2).sum(axis=2)
    nearest = distances.argmin(axis=1)
    for k, r in enumerate(fitted):
        assert r.size == (nearest == k).sum() and math.isclose(r.cost, distances[nearest == k, k].sum(), rel_tol=1e-6, abs_tol=1e-9)
        assert not r.size or abs(z[nearest == k].mean(axis=0) - centres[k]).max() <= 0.1


def test_years_are_clustered_by_themselves(spark, tables):
    rows = clusters.recluster_per_year(spark, tables).collect()
    expected = {(r.year_partition, r.id) for r in profiles.profile_by_year(spark, tables).collect() if r.year_partition is not None}
    assert {(r.year_partition, r.id) for r in rows} == expected and len(rows) == len(expected)
    for year in {r.year_partition for r in rows}:
        of_year = [r for r in rows if r.year_partition == year]
        labels = np.array([r.cluster_id for r in of_year])
        assert len(set(labels)) <= 4 and _nearest_own_mean(_standardized(of_year), labels) >= 0.99


def test_report_means_add_up_to_the_columns(spark, tables, gold):
    rows = clusters.cluster_report_job(spark, tables).collect()
    for position, label in enumerate(FEATURES):
        points = [r for r in rows if r.position == position]
        assert {r.label for r in points} == {label} and sum(r.n_locations for r in points) == len(gold)
        total = sum(r.mean * r.n_locations for r in points)
        assert math.isclose(total / len(gold), np.mean([g[label] or 0.0 for g in gold.values()]), abs_tol=1e-9)


def test_quality_of_clusterings(spark, data_root):
    d = f"{data_root}/sf0.001"
    sweep = {r.k: r for r in clusters.kmeans_k_sweep(spark, d).collect()}
    assert set(sweep) == set(range(2, 9)) and sweep[8].cost < sweep[2].cost
    (silhouette,) = clusters.cluster_silhouette(spark, d).collect()
    assert -1 <= silhouette.silhouette <= 1 and silhouette.n_clusters <= 4
    assert all(0 <= r.pair_agreement <= 1 and r.adjusted_rand <= 1 for r in clusters.cluster_stability(spark, d).collect())
    scored = clusters.score_profiles_with_saved_centres(spark, d).collect()
    assert scored and all(r.cluster_id in range(4) and r.distance >= 0 for r in scored)


def test_missing_columns_are_named(spark, data_root, scratch):
    gold = spark.createDataFrame([(1, 0.5)], "id int, speed double")
    with pytest.raises(ValueError, match="feature columns"):
        select_features(gold)
    with pytest.raises(ValueError, match="metric column.*weight"):
        with_metric(gold, "weight")
    inputs = Inputs(spark, f"{data_root}/sf0.001")
    with pytest.raises(ValueError, match="metric column.*weight"):
        run_layers(spark, inputs.snapshot_rows(), inputs.catalogs(), f"{scratch}/layers", metric="weight")


def test_timestamp_comes_from_the_best_source(spark):
    stamps = spark.createDataFrame([("20240601130000", "x/s_20200101000000.csv"), ("20241301000000", "x/s.csv")], "datatime string, file_path string")
    assert [str(r.datatime_ts) for r in ensure_timestamp(stamps).collect()] == ["2024-06-01 13:00:00", "None"]
    assert [str(r.datatime_ts) for r in ensure_timestamp(stamps.drop("datatime")).collect()] == ["2020-01-01 00:00:00", "None"]
    ready = stamps.withColumn("datatime_ts", stamps["datatime"])
    assert ensure_timestamp(ready) is ready
    with pytest.raises(ValueError, match="stamp source"):
        ensure_timestamp(stamps.select())
