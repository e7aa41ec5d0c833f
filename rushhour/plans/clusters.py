"""Clustering queries: features, k-means, fixed-centre scoring, reports and similarity.

Every query takes ``(spark, tables_dir)`` and returns a DataFrame. The gold
profile they start from is stored once under the shared work folder.
"""

from __future__ import annotations

import logging

from pyspark.ml.clustering import KMeansModel
from pyspark.ml.evaluation import ClusteringEvaluator
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rushhour.operators import clustering as cl
from rushhour.operators import reports as rep
from rushhour.operators.columns import TARGET_HOURS, feature_columns
from rushhour.plans.jobs import write_clusters
from rushhour.plans.layers import gold_profile as gold_profile_op
from rushhour.plans.profiles import GOLD_PROFILE_SQL, profile_by_year
from rushhour.sources.sinks import overwrite_table
from rushhour.sources.tables import Inputs, job_dir, materialize, read_parquet_tree, work_dir

log = logging.getLogger(__name__)

FEATURES = feature_columns()
ZCOLS = ["z_" + c for c in FEATURES]


def _gold(spark: SparkSession, tables_dir: str) -> DataFrame:
    inp = Inputs(spark, tables_dir)
    return gold_profile_op(inp.snapshot_rows(), inp.catalogs())


def _stored_gold(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The gold profile, written once under the work folder and read back."""
    return materialize(spark, _gold(spark, tables_dir), "gold")


def _z(spark: SparkSession, tables_dir: str) -> DataFrame:
    z, _ = cl.standardized_profiles(_stored_gold(spark, tables_dir), FEATURES)
    return z


def _fixed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Standardised profiles labelled by the four smallest-id centres."""
    z = _z(spark, tables_dir)
    centers = cl.smallest_id_centers(z, ZCOLS, 4)
    return cl.assign_clusters(z, ZCOLS, centers)


# --- DuckDB check SQL -------------------------------------------------------------

_X = ", ".join(f"coalesce(traffic_{h:02d}, 0.0) AS x{i}" for i, h in enumerate(TARGET_HOURS))
_STATS = ", ".join(f"avg(x{i}) AS m{i}, stddev_samp(x{i}) AS s{i}" for i in range(9))
_ZS = ", ".join(f"CASE WHEN s{i} > 0 THEN (x{i} - m{i}) / s{i} ELSE 0.0 END AS z{i}" for i in range(9))
_D2 = " + ".join(f"(z.z{i} - c.z{i}) * (z.z{i} - c.z{i})" for i in range(9))

# Gold rows zero-filled (x0..x8) and standardised (z0..z8), then the four
# smallest-id centres and each row's nearest centre.
_FIXED_CTES = f"""
WITH gold AS ({GOLD_PROFILE_SQL}),
xs AS (SELECT id, Coordx, Coordy, {_X} FROM gold),
st AS (SELECT {_STATS} FROM xs),
z AS (SELECT xs.*, {_ZS} FROM xs, st),
c AS (SELECT CAST(row_number() OVER (ORDER BY id) - 1 AS INTEGER) AS cid, * FROM
        (SELECT * FROM z WHERE id IS NOT NULL ORDER BY id LIMIT 4)),
d AS (SELECT z.id, c.cid, {_D2} AS d2 FROM z, c),
lab AS (SELECT id, arg_min(cid, (d2, cid)) AS cluster_id, sqrt(min(d2)) AS distance FROM d GROUP BY id),
labelled AS (SELECT xs.*, lab.cluster_id, lab.distance FROM xs JOIN lab ON xs.id IS NOT DISTINCT FROM lab.id)
"""


def fill_missing_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gold rows with every missing hour as 0.0; coordinates untouched."""
    x, cols = cl.zero_filled_profiles(_stored_gold(spark, tables_dir), FEATURES)
    return x.select("id", "Coordx", "Coordy", *cols)


FILL_MISSING_FEATURES_SQL = f"""
WITH gold AS ({GOLD_PROFILE_SQL})
SELECT id, Coordx, Coordy, {", ".join(f"coalesce(traffic_{h:02d}, 0.0) AS traffic_{h:02d}" for h in TARGET_HOURS)}
FROM gold
"""


def standardize_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per gold row, the nine z-scored hours as an ``ARRAY<DOUBLE>`` feature vector."""
    return _z(spark, tables_dir).select("id", cl.features_array(ZCOLS).alias("features"))


STANDARDIZE_PROFILES_SQL = f"""
WITH gold AS ({GOLD_PROFILE_SQL}),
xs AS (SELECT id, {_X} FROM gold),
st AS (SELECT {_STATS} FROM xs)
SELECT id, [{", ".join(f"CASE WHEN s{i} > 0 THEN (x{i} - m{i}) / s{i} ELSE 0.0 END" for i in range(9))}] AS features
FROM xs, st
"""


def assign_fixed_centers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each location's nearest of four given centres (the four smallest ids' profiles)."""
    return _fixed(spark, tables_dir).select("id", "cluster_id", "distance")


ASSIGN_FIXED_CENTERS_SQL = _FIXED_CTES + "SELECT id, cluster_id, distance FROM labelled"


def cluster_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean hour-of-day curve of each cluster, original units, filled zeros included."""
    return rep.cluster_profiles(_fixed(spark, tables_dir), FEATURES).orderBy("cluster_id")


CLUSTER_PROFILES_SQL = _FIXED_CTES + f"""
SELECT cluster_id, {", ".join(f"avg(x{i}) AS traffic_{h:02d}" for i, h in enumerate(TARGET_HOURS))}
FROM labelled GROUP BY cluster_id ORDER BY cluster_id
"""


def cluster_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Long-form curve points behind the per-cluster line charts."""
    return rep.cluster_series(_fixed(spark, tables_dir), FEATURES).select("cluster_id", "position", "label", "mean")


_SERIES = " UNION ALL ".join(
    f"SELECT cluster_id, {i} AS position, 'traffic_{h:02d}' AS label, avg(x{i}) AS mean, count(*) AS n_locations FROM labelled GROUP BY cluster_id"
    for i, h in enumerate(TARGET_HOURS)
)

CLUSTER_SERIES_SQL = _FIXED_CTES + f"SELECT cluster_id, position, label, mean FROM ({_SERIES})"


def cluster_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of distinct clusters that received locations."""
    return rep.cluster_count(_fixed(spark, tables_dir))


CLUSTER_COUNT_SQL = _FIXED_CTES + "SELECT count(DISTINCT cluster_id) AS n_clusters FROM labelled"


def map_center(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Map centre: mean latitude and longitude of located gold rows."""
    return rep.map_center(_stored_gold(spark, tables_dir))


MAP_CENTER_SQL = f"""
WITH gold AS ({GOLD_PROFILE_SQL})
SELECT avg(Coordy) AS center_lat, avg(Coordx) AS center_lon, count(*) AS n_located
FROM gold WHERE Coordx IS NOT NULL AND Coordy IS NOT NULL
"""


def map_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Located locations with cluster colour, legend label and popup text."""
    return rep.map_points(_fixed(spark, tables_dir))


MAP_POINTS_SQL = _FIXED_CTES + """
SELECT id, Coordx, Coordy, cluster_id,
       CASE cluster_id WHEN 0 THEN '#ff7f0e' WHEN 1 THEN '#d62728' WHEN 2 THEN '#2ca02c' WHEN 3 THEN '#1f77b4' ELSE '#000000' END AS color,
       CASE cluster_id WHEN 0 THEN 'medium/high' WHEN 1 THEN 'high' WHEN 2 THEN 'very low' WHEN 3 THEN 'medium/low'
            ELSE 'Cluster ' || cluster_id END AS legend,
       'id: ' || id || ', Cluster: ' || cluster_id AS popup
FROM labelled WHERE Coordx IS NOT NULL AND Coordy IS NOT NULL
"""


def cluster_rank_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clusters named by overall congestion rank, so legends survive relabelling."""
    return rep.rank_labels(_fixed(spark, tables_dir), FEATURES)


CLUSTER_RANK_LABELS_SQL = _FIXED_CTES + f"""
, per AS (SELECT cluster_id, avg(({" + ".join(f"x{i}" for i in range(9))}) / 9.0) AS level, count(*) AS n_locations
          FROM labelled GROUP BY cluster_id),
  r AS (SELECT *, CAST(row_number() OVER (ORDER BY level DESC, cluster_id) AS INTEGER) AS rank,
               count(*) OVER () AS k FROM per)
SELECT cluster_id, level, rank,
       CASE WHEN k = 4 THEN ['high', 'medium/high', 'medium/low', 'very low'][rank] ELSE 'rank ' || rank END AS label,
       n_locations
FROM r
"""


def cluster_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored clusters layer: gold zero-filled, standardised, k-means with k=4, seed 42."""
    base = job_dir(spark, "cluster_job", tables_dir)
    overwrite_table(_gold(spark, tables_dir), f"{base}/gold")
    return write_clusters(spark, f"{base}/gold", f"{base}/clusters", k=4, seed=42)


def cluster_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-cluster mean curves from the stored labelled table; also writes map points and centre.

    Reads every Parquet file under the labelled table's folder and fails if
    there is none. Map points and the map centre are written beside it.
    """
    base = job_dir(spark, "cluster_report_job", tables_dir)
    overwrite_table(_gold(spark, tables_dir), f"{base}/gold")
    write_clusters(spark, f"{base}/gold", f"{base}/clusters")
    labelled = read_parquet_tree(spark, f"{base}/clusters")
    overwrite_table(rep.ranked_map_points(labelled, FEATURES), f"{base}/map_points")
    overwrite_table(rep.map_center(labelled), f"{base}/map_center")
    return rep.cluster_series(labelled, FEATURES)


def fitted_cluster_map(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Map points of the fitted clusters; colour and legend follow each cluster's congestion level."""
    return rep.ranked_map_points(cluster_job(spark, tables_dir), FEATURES)


def map_tile_pyramid(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fitted cluster map in tiles for every zoom level below 14, so that large maps stay drawable."""
    return rep.tile_pyramid(fitted_cluster_map(spark, tables_dir))


def kmeans_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Four k-means centres (seed 42) in standardised units, with size and cost.

    Size and cost are recomputed from the centres: rows nearest to each
    (ties to the smaller number) and their summed squared distance.
    """
    z = _z(spark, tables_dir)
    model = cl.fit_kmeans(z, ZCOLS, k=4, seed=42)
    centers = [list(map(float, c)) for c in model.clusterCenters()]
    for i, c in enumerate(centers):
        log.info("centre %d: %s", i, [round(x, 6) for x in c])
    return cl.center_summary(z, ZCOLS, centers, spark)


def kmeans_k_sweep(spark: SparkSession, tables_dir: str, ks=range(2, 9)) -> DataFrame:
    """Cost (within-cluster sum of squares) and clusters used for k = 2..8.

    The standardised profiles are stored once; each k is one distributed
    fit over them.
    """
    z = materialize(spark, _z(spark, tables_dir), "k_sweep_features")
    rows = []
    for k in ks:
        model = cl.fit_kmeans(z, ZCOLS, k=k, seed=42)
        centers = [list(map(float, c)) for c in model.clusterCenters()]
        summ = cl.center_summary(z, ZCOLS, centers, spark)
        agg = summ.agg(F.sum("cost").alias("cost"), F.count_if(F.col("size") > 0).alias("n_used")).first()
        rows.append((int(k), len(centers), int(agg["n_used"]), float(agg["cost"] or 0.0)))
    return spark.createDataFrame(rows, "k INT, n_centers INT, n_used INT, cost DOUBLE")


def cluster_silhouette(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean silhouette (squared Euclidean) of the four-cluster k-means labelling."""
    z = materialize(spark, _z(spark, tables_dir), "silhouette_features")
    model = cl.fit_kmeans(z, ZCOLS, k=4, seed=42)
    centers = [list(map(float, c)) for c in model.clusterCenters()]
    lab = cl.assemble_features(cl.assign_clusters(z, ZCOLS, centers), ZCOLS)
    n_used = lab.select("cluster_id").distinct().count()
    sil = (
        ClusteringEvaluator(featuresCol="features", predictionCol="cluster_id", metricName="silhouette").evaluate(lab)
        if n_used > 1
        else float("nan")
    )
    return spark.createDataFrame([(4, n_used, float(sil))], "k INT, n_clusters INT, silhouette DOUBLE")


def cluster_stability(spark: SparkSession, tables_dir: str, seeds=(42, 7, 2024), partitions=(8, 3, 5)) -> DataFrame:
    """How often location pairs stay together across fits with other seeds and partitionings.

    For each fit against the baseline (seed 42, 8 partitions), co-clustered
    pairs are counted from the contingency table of the two labellings
    (sum of n*(n-1)/2 per cell), never by forming pairs. ``pair_agreement``
    is the share of pairs together in the baseline that stay together; the
    adjusted Rand index is reported too.
    """
    z = materialize(spark, _z(spark, tables_dir), "stability_features")
    labels = {}
    for s, p in zip(seeds, partitions):
        m = cl.fit_kmeans(z, ZCOLS, k=4, seed=s, partitions=p)
        centers = [list(map(float, c)) for c in m.clusterCenters()]
        labels[(s, p)] = cl.assign_clusters(z, ZCOLS, centers).select(
            F.coalesce(F.col("id").cast("string"), F.lit("<null>")).alias("_k"), F.col("cluster_id").alias(f"c_{s}_{p}")
        )
    base_key = (seeds[0], partitions[0])
    joined = labels[base_key]
    for key, lab in labels.items():
        if key != base_key:
            joined = joined.join(lab, "_k")
    rows = []
    b = f"c_{base_key[0]}_{base_key[1]}"
    pairs = lambda c: (F.col(c) * (F.col(c) - 1) / 2)
    for s, p in list(labels)[1:]:
        o = f"c_{s}_{p}"
        cells = joined.groupBy(b, o).agg(F.count(F.lit(1)).alias("n"))
        both = cells.agg(F.sum(pairs("n")).alias("both"), F.sum("n").alias("total")).first()
        ra = cells.groupBy(b).agg(F.sum("n").alias("n")).agg(F.sum(pairs("n")).alias("a")).first()["a"]
        rb = cells.groupBy(o).agg(F.sum("n").alias("n")).agg(F.sum(pairs("n")).alias("b")).first()["b"]
        n = both["total"]
        total_pairs = n * (n - 1) / 2
        expected = (ra * rb / total_pairs) if total_pairs else 0.0
        max_index = (ra + rb) / 2
        ari = (both["both"] - expected) / (max_index - expected) if max_index != expected else 1.0
        rows.append((int(s), int(p), float(both["both"] / ra) if ra else 1.0, float(ari)))
    return spark.createDataFrame(rows, "seed INT, partitions INT, pair_agreement DOUBLE, adjusted_rand DOUBLE")


def recluster_per_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Four k-means clusters per UTC stamp year, each year standardised on its own rows."""
    prof = materialize(spark, profile_by_year(spark, tables_dir), "profile_by_year")
    years = [r["year_partition"] for r in prof.select("year_partition").where(F.col("year_partition").isNotNull()).distinct().collect()]
    out = None
    for y in sorted(years):
        yp = prof.where(F.col("year_partition") == y)
        lab, _ = cl.cluster_table(yp, k=4, seed=42, cols=FEATURES)
        lab = lab.select(F.lit(y).cast("int").alias("year_partition"), "id", "cluster_id", *FEATURES)
        out = lab if out is None else out.unionByName(lab)
    if out is None:
        return spark.createDataFrame([], "year_partition INT, id INT, cluster_id INT, " + ", ".join(f"{c} DOUBLE" for c in FEATURES))
    return out


def cluster_membership_changes(spark: SparkSession, tables_dir: str, before: int = 2024, after: int = 2025) -> DataFrame:
    """Locations whose traffic pattern shifted: their cluster's congestion rank in two stamp years.

    Each year is clustered on its own and stored; the stored tables are compared.
    """
    prof = materialize(spark, profile_by_year(spark, tables_dir), "profile_by_year")

    def clustered(year: int) -> DataFrame:
        rows = prof.where(F.col("year_partition") == year)
        if rows.isEmpty():
            labelled = rows.withColumn("cluster_id", F.lit(None).cast("int"))
        else:
            labelled, _ = cl.cluster_table(rows, k=4, seed=42, cols=FEATURES)
        return materialize(spark, labelled.select("id", "cluster_id", *FEATURES), f"clusters_{year}")

    return rep.membership_changes(clustered(before), clustered(after), FEATURES)


def score_profiles_with_saved_centres(spark: SparkSession, tables_dir: str, fit_year: int = 2024, score_year: int = 2025) -> DataFrame:
    """Label the 2025 profiles with centres fitted on 2024, without refitting.

    The 2024 model is saved and loaded again, as a scoring job would do; the
    2025 profiles are standardised with the 2024 statistics, so both years
    share one feature space.
    """
    prof = materialize(spark, profile_by_year(spark, tables_dir), "profile_by_year")
    fit_rows, cols = cl.zero_filled_profiles(prof.where(F.col("year_partition") == fit_year), FEATURES)
    score_rows, _ = cl.zero_filled_profiles(prof.where(F.col("year_partition") == score_year), FEATURES)
    stats = fit_rows.agg(*[F.avg(c).alias(f"m{i}") for i, c in enumerate(cols)], *[F.stddev_samp(c).alias(f"s{i}") for i, c in enumerate(cols)]).first()

    def zs(df):
        exprs = {}
        for i, c in enumerate(cols):
            m, s = stats[f"m{i}"], stats[f"s{i}"]
            exprs["z_" + c] = F.lit(0.0) if (m is None or not s) else (F.col(c) - F.lit(float(m))) / F.lit(float(s))
        return df.withColumns(exprs)

    model = cl.fit_kmeans(zs(fit_rows), ZCOLS, k=4, seed=42)
    path = work_dir(spark, "saved_centres")
    model.write().overwrite().save(path)
    centers = [list(map(float, c)) for c in KMeansModel.load(path).clusterCenters()]
    scored = cl.assign_clusters(zs(score_rows), ZCOLS, centers)
    return scored.select(F.lit(score_year).cast("int").alias("year_partition"), "id", "Coordx", "Coordy", "cluster_id", "distance")


def nearest_profile_neighbors(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """For each location, the five locations with the closest standardised daily profile.

    All gold rows (the NULL id too) enter the standardisation; only rows
    with an id take part in the search.
    """
    from rushhour.operators.similarity import nearest_neighbors

    z = materialize(spark, _z(spark, tables_dir).where(F.col("id").isNotNull()).select(
        "id", cl.features_array(ZCOLS).alias("vec")), "neighbor_points")
    return nearest_neighbors(z, len(ZCOLS), k=k)


_ZVEC = ", ".join(f"z{i}" for i in range(9))

NEAREST_PROFILE_NEIGHBORS_SQL = f"""
WITH gold AS ({GOLD_PROFILE_SQL}),
xs AS (SELECT id, {_X} FROM gold),
st AS (SELECT {_STATS} FROM xs),
z AS (SELECT xs.id, {_ZS} FROM xs, st),
p AS (SELECT id, [{_ZVEC}] AS v FROM z WHERE id IS NOT NULL),
d AS (SELECT a.id, b.id AS neighbor_id,
             sqrt(list_sum(list_transform(range(1, 10), lambda i: (a.v[i] - b.v[i]) * (a.v[i] - b.v[i])))) AS distance
      FROM p a JOIN p b ON a.id <> b.id)
SELECT id, CAST(rank AS INTEGER) AS rank, neighbor_id, distance FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY distance, neighbor_id) AS rank FROM d
) WHERE rank <= 5
"""


def similar_profile_pairs(spark: SparkSession, tables_dir: str, min_r: float = 0.98) -> DataFrame:
    """All location pairs whose hour-of-day curves correlate at r >= 0.98."""
    from rushhour.operators.similarity import correlated_pairs

    x, cols = cl.zero_filled_profiles(_stored_gold(spark, tables_dir), FEATURES)
    pts = x.where(F.col("id").isNotNull()).select("id", cl.features_array(cols).alias("x"))
    return correlated_pairs(pts, min_r)


SIMILAR_PROFILE_PAIRS_SQL = f"""
WITH gold AS ({GOLD_PROFILE_SQL}),
xs AS (SELECT id, {_X} FROM gold WHERE id IS NOT NULL),
long AS (SELECT id, i, [{", ".join(f"x{i}" for i in range(9))}][i] AS x FROM xs, range(1, 10) t(i)),
nc AS (SELECT id FROM long GROUP BY id HAVING max(x) > min(x)),
l2 AS (SELECT * FROM long WHERE id IN (SELECT id FROM nc))
SELECT a.id AS id_a, b.id AS id_b, corr(a.x, b.x) AS r
FROM l2 a JOIN l2 b ON a.i = b.i AND a.id < b.id
GROUP BY a.id, b.id HAVING corr(a.x, b.x) >= 0.98
"""
