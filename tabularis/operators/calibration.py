"""Scores turned into event rates by a non-decreasing function."""

from __future__ import annotations

from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def fit_calibration(known: DataFrame, score: str, label: str) -> IsotonicRegressionModel | None:
    """The non-decreasing step function with the least squared error; None without rows.

    Rows are averaged per distinct score first.  Each range of scores is pooled
    into blocks by its own task and the blocks are pooled again, so only blocks
    reach the Spark driver, of which binary outcomes leave few.
    """
    points = known.groupBy(F.col(score).alias("score")).agg(
        F.avg(F.col(label).cast("double")).alias("rate"), F.count("*").cast("double").alias("rows"))
    if not points.head(1):
        return None
    return IsotonicRegression(featuresCol="score", labelCol="rate", weightCol="rows").fit(points)


def calibrated(scored: DataFrame, model: IsotonicRegressionModel | None, score: str, out: str) -> DataFrame:
    """Add ``out``: linear between neighbouring known scores, level beyond them, NULL without a model."""
    if model is None:
        return scored.withColumn(out, F.lit(None).cast("double"))
    return model.setFeaturesCol(score).setPredictionCol(out).transform(scored)
