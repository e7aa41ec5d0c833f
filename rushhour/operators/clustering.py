"""Profile features, standardisation and k-means clustering.

Profiles are small -- one row per location -- but they are still handled as
distributed DataFrames: statistics come from one aggregation, distances are
column expressions, and k-means runs in MLlib. Only fixed-size values (column
means, standard deviations and centres) ever reach the Python driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rushhour.operators.columns import fill_missing, select_features


def standardize_columns(df: DataFrame, cols: Sequence[str], prefix: str = "z_") -> DataFrame:
    """Add ``z_<col>``: each column minus its mean over the sample standard deviation.

    The z-score is 0 where the deviation is 0 or undefined (a constant column
    or a single row). Statistics come from one aggregation; only the 2 x
    ``len(cols)`` numbers return to the driver.
    """
    stats = df.agg(
        *[F.avg(c).alias(f"m{i}") for i, c in enumerate(cols)],
        *[F.stddev_samp(c).alias(f"s{i}") for i, c in enumerate(cols)],
    ).first()
    out = {}
    for i, c in enumerate(cols):
        m, s = stats[f"m{i}"], stats[f"s{i}"]
        if m is None or s is None or s != s or s == 0.0:
            out[prefix + c] = F.lit(0.0)
        else:
            out[prefix + c] = (F.col(c) - F.lit(float(m))) / F.lit(float(s))
    return df.withColumns(out)


def features_array(cols: Sequence[str]) -> Column:
    """Columns packed, in order, into an ``ARRAY<DOUBLE>``."""
    return F.array(*[F.col(c).cast("double") for c in cols])


def assemble_features(df: DataFrame, cols: Sequence[str], out: str = "features") -> DataFrame:
    """Columns packed, in order, into one MLlib vector."""
    return df.withColumn(out, array_to_vector(features_array(cols)))


def zero_filled_profiles(gold: DataFrame, cols: Sequence[str] | None = None) -> tuple[DataFrame, list[str]]:
    """Gold rows with missing hours as 0.0; returns the frame and its feature columns."""
    if cols is None:
        _, cols = select_features(gold)
    return fill_missing(gold, cols), list(cols)


def standardized_profiles(gold: DataFrame, cols: Sequence[str] | None = None) -> tuple[DataFrame, list[str]]:
    """Zero-filled profiles plus their z-scores ``z_traffic_HH``; returns frame and z columns."""
    x, cols = zero_filled_profiles(gold, cols)
    z = standardize_columns(x, cols)
    return z, ["z_" + c for c in cols]


def fit_kmeans(
    df: DataFrame,
    zcols: Sequence[str],
    k: int = 4,
    seed: int = 42,
    max_iter: int = 100,
    tol: float = 1e-6,
    partitions: int | None = None,
) -> KMeansModel:
    """K-means on the standardised columns, Euclidean, k-means|| initialisation.

    The input is hash-partitioned by id and sorted within partitions before
    the fit, so the same data and seed give the same centres whatever the
    upstream partitioning. ``partitions`` defaults to the session's shuffle
    partitions. It is persisted only while the fit iterates.
    """
    feats = assemble_features(df, zcols).select("id", "features")
    partitions = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    feats = feats.repartition(partitions, "id").sortWithinPartitions("id").persist()
    try:
        model = KMeans(
            k=k, seed=seed, maxIter=max_iter, tol=tol, featuresCol="features", predictionCol="cluster_id"
        ).fit(feats)
    finally:
        feats.unpersist()
    return model


def nearest_center(zcols: Sequence[str], centers: Sequence[Sequence[float]]) -> Column:
    """Struct ``(d2, cluster_id)`` of the nearest centre; ties go to the smaller number."""
    cands = []
    for i, c in enumerate(centers):
        d2 = None
        for zc, v in zip(zcols, c):
            term = (F.col(zc) - F.lit(float(v))) * (F.col(zc) - F.lit(float(v)))
            d2 = term if d2 is None else d2 + term
        cands.append(F.struct(d2.alias("d2"), F.lit(i).alias("cluster_id")))
    return cands[0] if len(cands) == 1 else F.least(*cands)


def assign_clusters(df: DataFrame, zcols: Sequence[str], centers: Sequence[Sequence[float]]) -> DataFrame:
    """Add ``cluster_id`` (nearest centre) and ``distance`` (Euclidean) to it."""
    near = nearest_center(zcols, centers)
    return df.withColumn("_near", near).withColumns(
        {"cluster_id": F.col("_near.cluster_id").cast("int"), "distance": F.sqrt(F.col("_near.d2"))}
    ).drop("_near")


def smallest_id_centers(z: DataFrame, zcols: Sequence[str], n: int = 4) -> list[list[float]]:
    """Centres taken as the z vectors of the ``n`` smallest non-NULL ids, in id order."""
    rows = z.where(F.col("id").isNotNull()).orderBy("id").limit(n).select(*zcols).collect()
    return [[float(r[c]) for c in zcols] for r in rows]


def cluster_centers(spark, model: KMeansModel, zcols: Sequence[str]) -> DataFrame:
    """Fitted centres as a table ``(cluster_id, center ARRAY<DOUBLE>)``."""
    rows = [(i, [float(x) for x in c]) for i, c in enumerate(model.clusterCenters())]
    return spark.createDataFrame(rows, "cluster_id INT, center ARRAY<DOUBLE>")


def center_summary(z: DataFrame, zcols: Sequence[str], centers: Sequence[Sequence[float]], spark) -> DataFrame:
    """Per centre: the centre, rows nearest to it and their summed squared distance."""
    assigned = z.withColumn("_near", nearest_center(zcols, centers)).groupBy(
        F.col("_near.cluster_id").cast("int").alias("cluster_id")
    ).agg(F.count(F.lit(1)).alias("size"), F.sum("_near.d2").alias("cost"))
    cdf = spark.createDataFrame([(i, [float(x) for x in c]) for i, c in enumerate(centers)], "cluster_id INT, center ARRAY<DOUBLE>")
    return cdf.join(assigned, "cluster_id", "left").select(
        "cluster_id",
        "center",
        F.coalesce("size", F.lit(0)).cast("bigint").alias("size"),
        F.coalesce("cost", F.lit(0.0)).alias("cost"),
    )


def cluster_table(gold: DataFrame, k: int = 4, seed: int = 42, cols: Sequence[str] | None = None) -> tuple[DataFrame, KMeansModel]:
    """Label every gold row with a k-means cluster; features are stored unscaled.

    Coordinates ride along but are not features. Returns the labelled frame
    ``(id, Coordx, Coordy, cluster_id, traffic_*)`` and the fitted model.
    """
    z, zcols = standardized_profiles(gold, cols)
    xcols = [c[2:] for c in zcols]
    model = fit_kmeans(z, zcols, k=k, seed=seed)
    centers = [list(map(float, c)) for c in model.clusterCenters()]
    labelled = assign_clusters(z, zcols, centers)
    return labelled.select("id", "Coordx", "Coordy", "cluster_id", *xcols), model


def to_features_array(z: DataFrame, zcols: Sequence[str], out: str = "features") -> DataFrame:
    return z.withColumn(out, features_array(zcols))

