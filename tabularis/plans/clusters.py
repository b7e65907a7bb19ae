"""Clustering of the prepared screening points (label unused): k-means with
k = 3 and bisecting k-means with k = 4, seed 1, their centres and
silhouettes, a scan over k, and a stroke profile of the k-means clusters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabularis.operators.clustering import (
    nearest_center,
    assign,
    centers,
    centers_table,
    fit_bisecting,
    fit_kmeans,
    silhouette as silhouette_of,
)
from tabularis.operators.persist import SideOutputs
from tabularis.plans.points import WEIGHT, Points, modelling_points
from tabularis.plans.screening import KEY, LABEL

KMEANS_K = 3
BISECTING_K = 4
SEED = 1
MAX_ITER = 20
TOL = 1e-4
SCAN_KS = range(2, 9)


def _kmeans(pts: Points, k: int = KMEANS_K):
    return fit_kmeans(pts.distinct, "features_vec", k=k, seed=SEED, max_iter=MAX_ITER, tol=TOL, weight=WEIGHT)


def _bisecting(pts: Points):
    """The fit on distinct points, or on all rows where the two may choose another cluster to split.

    That takes a leaf of equal points, which cannot be split: the largest of the others comes first.
    """
    settings = {"k": BISECTING_K, "seed": SEED, "max_iter": MAX_ITER}
    model = fit_bisecting(pts.distinct, "features_vec", **settings, weight=WEIGHT)
    leaves = assign(model, pts.distinct).groupBy("cluster_id").agg((F.min("features") == F.max("features")).alias("equal"))
    return fit_bisecting(pts.table, "features_vec", **settings) if any(r.equal for r in leaves.collect()) else model


def kmeans_assign(spark: SparkSession, folder: str, features: str | None = None) -> DataFrame:
    """Cluster of every prepared row under the 3-centre k-means fit."""
    with modelling_points(spark, folder, features, keep_rows=False) as pts:
        return assign(_kmeans(pts), pts.table).select(KEY, "cluster_id")


def bisecting_assign(spark: SparkSession, folder: str, features: str | None = None) -> DataFrame:
    """Leaf cluster of every prepared row under bisecting k-means."""
    with modelling_points(spark, folder, features, keep_rows=False) as pts:
        return assign(_bisecting(pts), pts.table).select(KEY, "cluster_id")


def cluster_centers(spark: SparkSession, folder: str, features: str | None = None) -> DataFrame:
    """Centre coordinates of both models, one row per slot."""
    with modelling_points(spark, folder, features, keep_rows=False) as pts:
        return centers_table(spark, [("kmeans", _kmeans(pts)), ("bisecting", _bisecting(pts))])


def silhouette(spark: SparkSession, folder: str, features: str | None = None) -> DataFrame:
    """Mean silhouette (squared Euclidean) of each clustering."""
    with modelling_points(spark, folder, features, keep_rows=False) as pts:
        rows = []
        for name, model in [("kmeans", _kmeans(pts)), ("bisecting", _bisecting(pts))]:
            rows.append((name, silhouette_of(assign(model, pts.distinct), "features_vec", weight=WEIGHT)))
        return spark.createDataFrame(rows, "model string, silhouette double")


def _squared_error(points: DataFrame, model) -> float:
    """Sum of the squared distances to the nearest of the model's final centres."""
    _, distance = nearest_center("features", centers(model))
    times = F.col(WEIGHT) if WEIGHT in points.columns else F.lit(1)
    return float(points.agg(F.sum(distance * distance * times)).first()[0])


def silhouette_by_k(spark: SparkSession, folder: str, features: str | None = None) -> DataFrame:
    """Silhouette and within-cluster squared error of k-means for k = 2..8."""
    with modelling_points(spark, folder, features, keep_rows=False) as pts:
        rows = []
        for k in SCAN_KS:
            model = _kmeans(pts, k)
            assigned = assign(model, pts.distinct)
            rows.append((k, silhouette_of(assigned, "features_vec", weight=WEIGHT), _squared_error(pts.distinct, model)))
        return spark.createDataFrame(rows, "k int, silhouette double, wssse double")


def _cluster_sizes(spark: SparkSession, model, assigned: DataFrame) -> DataFrame:
    sizes = assigned.groupBy("cluster_id").agg(F.sum(WEIGHT).alias("rows"))
    cents = spark.createDataFrame(
        [(i, c) for i, c in enumerate(centers(model))], "cluster_id int, center array<double>"
    )
    return sizes.join(F.broadcast(cents), "cluster_id").select("cluster_id", "rows", "center")


def _cluster_job(spark, folder, output_dir, features, fit, name):
    out = SideOutputs(spark, output_dir, name)
    with modelling_points(spark, folder, features, keep_rows=False) as pts:
        model = fit(pts)
        out.write(centers_table(spark, [(name, model)]), "centers")
        out.write(assign(model, pts.table).select(KEY, "cluster_id"), "assignments")
        assigned = assign(model, pts.distinct)
        out.write(spark.createDataFrame([(name, silhouette_of(assigned, "features_vec", weight=WEIGHT))],
                                        "model string, silhouette double"), "silhouette")
        return spark.createDataFrame(_cluster_sizes(spark, model, assigned).collect(),
                                     "cluster_id int, rows bigint, center array<double>")


def kmeans_job(spark: SparkSession, folder: str, output_dir: str | None = None,
               features: str | None = None) -> DataFrame:
    """The k-means run: ``cluster_id, rows, center`` for the 3 clusters.

    Also writes each row's cluster, the silhouette and the centres (see
    :class:`SideOutputs`).
    ``features`` names rows that were prepared before (see :func:`modelling_points`).
    """
    return _cluster_job(spark, folder, output_dir, features, _kmeans, "kmeans")


def bisecting_kmeans_job(spark: SparkSession, folder: str, output_dir: str | None = None,
                         features: str | None = None) -> DataFrame:
    """The bisecting k-means run: ``cluster_id, rows, center`` per leaf.

    Also writes each row's cluster, the silhouette and the centres.
    ``features`` names rows that were prepared before (see :func:`modelling_points`).
    """
    return _cluster_job(spark, folder, output_dir, features, _bisecting, "bisecting")


def cluster_stroke_profile(spark: SparkSession, folder: str, features: str | None = None) -> DataFrame:
    """Size, stroke rate, mean glucose and mean bmi of each k-means cluster."""
    with modelling_points(spark, folder, features, keep_rows=False) as pts:
        assigned = assign(_kmeans(pts), pts.table)
        return assigned.groupBy("cluster_id").agg(
            F.count("*").alias("rows"),
            F.sum((F.col(LABEL) == 1).cast("bigint")).alias("strokes"),
            (F.sum((F.col(LABEL) == 1).cast("double")) / F.count("*")).alias("stroke_rate"),
            F.avg("avg_glucose_level").alias("mean_glucose"),
            F.avg("bmi_imputed").alias("mean_bmi"),
        )
