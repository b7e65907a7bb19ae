"""k-means, bisecting k-means and the silhouette on Spark ML.

Both algorithms work on unscaled points, so slots with a wide range dominate
the distances; scale the slots first when that is not wanted.  Each k-means
round is one distributed pass with the centres broadcast (k x d values);
the silhouette uses per-cluster sums, not pairs of rows, so it is linear in
the rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.clustering import BisectingKMeans, BisectingKMeansModel, KMeans, KMeansModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabularis.functions.vectors import vector_to_doubles
from tabularis.operators.models import small_table


def fit_kmeans(
    df: DataFrame, features_col: str, k: int = 3, seed: int = 1, max_iter: int = 20, tol: float = 1e-4,
    weight: str | None = None,
) -> KMeansModel:
    """k-means with a k-means|| start (two steps), Euclidean distance.

    ``weight`` names the column with the number of rows that each row stands for.
    """
    estimator = KMeans(featuresCol=features_col, predictionCol="cluster_id", k=k, seed=seed, maxIter=max_iter, tol=tol)
    return _fitted(estimator, df, features_col, weight)


def fit_bisecting(
    df: DataFrame, features_col: str, k: int = 4, seed: int = 1, max_iter: int = 20, weight: str | None = None
) -> BisectingKMeansModel:
    """Top-down splitting by 2-means into at most ``k`` leaves.

    ``weight`` names the column with the number of rows that each row stands
    for.  Where not all clusters of a level can be split any more, the one with
    the most rows given, not the most weight, is split first.
    """
    estimator = BisectingKMeans(featuresCol=features_col, predictionCol="cluster_id", k=k, seed=seed, maxIter=max_iter)
    return _fitted(estimator, df, features_col, weight)


def _fitted(estimator: KMeans | BisectingKMeans, df: DataFrame, features_col: str, weight: str | None):
    """The fit on the columns that it reads.

    Spark ML keeps decoded vectors for its rounds unless it is given a persisted
    table itself, whose rows it would decode again in every round.
    """
    points = df.select(features_col, *([weight] if weight else []))
    return (estimator.setWeightCol(weight) if weight else estimator).fit(points)


def assign(model, df: DataFrame) -> DataFrame:
    """Add ``cluster_id`` (int) as the model assigns it."""
    return model.transform(df).withColumn("cluster_id", F.col("cluster_id").cast("int"))


def centers(model) -> list[list[float]]:
    return [[float(v) for v in c] for c in model.clusterCenters()]


def centers_table(spark: SparkSession, named: Sequence[tuple[str, object]]) -> DataFrame:
    """``model, cluster_id, slot, value`` for each named model's centres."""
    rows = []
    for name, model in named:
        for cid, c in enumerate(centers(model)):
            rows.extend((name, cid, slot, v) for slot, v in enumerate(c))
    return small_table(spark, rows, "model string, cluster_id int, slot int, value double")


def silhouette(assigned: DataFrame, features_col: str, cluster_col: str = "cluster_id", weight: str | None = None) -> float:
    """Mean silhouette under squared Euclidean distance.

    For x in cluster C, a is the mean squared distance to the other members
    of C and b the least mean squared distance to another cluster's members;
    a point alone in its cluster scores 0.  A single cluster is an error.
    ``weight`` names the column with the number of equal points that a row stands for.

    The mean squared distance from x to a cluster is that to its centre plus the
    cluster's own mean squared distance from it, so no pair of rows is formed.
    """
    w = F.col(weight).cast("double") if weight else F.lit(1.0)
    points = assigned.select(vector_to_doubles(features_col).alias("x"), F.col(cluster_col).alias("c"), w.alias("w"))
    first = points.first()
    slots = range(len(first.x) if first else 0)
    found = points.groupBy("c").agg(F.sum("w").alias("n"), F.array(
        *[F.sum(F.col("w") * F.col("x")[j]) / F.sum("w") for j in slots]).alias("center")).orderBy("c").collect()
    if len(found) < 2:
        raise ValueError("a silhouette needs at least two clusters")
    away = [squared_distance("x", r.center) for r in found]
    own = [F.col("c") == F.lit(r.c) for r in found]
    spread = points.agg(*[F.sum(F.when(o, F.col("w") * d)) / r.n for o, d, r in zip(own, away, found)]).first()
    # A column of its own, so that each distance is computed once and not wherever it is compared.
    measured = points.select("w", "c", F.array(*[d + F.lit(s) for d, s in zip(away, spread)]).alias("means"))
    means = [F.col("means")[k] for k in range(len(found))]
    inside = F.coalesce(*[F.when(o, m * (r.n / (r.n - 1) if r.n > 1 else 0.0)) for o, m, r in zip(own, means, found)])
    others = F.array_min(F.array(*[F.when(~o, m) for o, m in zip(own, means)]))
    alone = F.coalesce(*[F.when(o, F.lit(r.n <= 1)) for o, r in zip(own, found)])
    score = measured.select("w", inside.alias("a"), others.alias("b"), alone.alias("alone")).select(
        "w", "alone", "a", "b", F.greatest("a", "b").alias("larger"))
    value = F.when(F.col("alone") | (F.col("larger") == 0), 0.0).otherwise((F.col("b") - F.col("a")) / F.col("larger"))
    return float(score.agg(F.sum(value * F.col("w")) / F.sum("w")).first()[0])


def squared_distance(array_col: str, center: Sequence[float]) -> Column:
    """Squared Euclidean distance from an ``array<double>`` to a fixed point."""
    expr = F.lit(0.0)
    for j, cj in enumerate(center):
        d = F.col(array_col)[j] - F.lit(float(cj))
        expr = expr + d * d
    return expr


def nearest_center(array_col: str, center_list: Sequence[Sequence[float]]) -> tuple[Column, Column]:
    """``(cluster_id, distance)`` of the nearest centre, ties to the lower id.

    The centres are literals, so this is a projection inside generated code.
    """
    dists = [squared_distance(array_col, c) for c in center_list]
    best = F.least(*dists) if len(dists) > 1 else dists[0]
    cid = F.lit(None).cast("int")
    for i in reversed(range(len(dists))):
        cid = F.when(dists[i] == best, F.lit(i)).otherwise(cid)
    return cid, F.sqrt(best)
