"""Elastic-net least squares on Spark ML, with its reports as tables.

Spark's ``LinearRegression`` with at most 4096 features takes the normal
equations route: one distributed pass builds the weighted Gram matrix, and
the elastic-net problem on it is solved on the Spark driver, whose work is
independent of the row count.  The objective is

    (1/2n) sum((y - b - w.x) / sd_y)^2 + (lam / sd_y)(alpha sum|u_j| + (1-alpha)/2 sum u_j^2)

with ``u_j = w_j sd_j / sd_y`` and population standard deviations; the
intercept is not penalised.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabularis.operators.models import linear_score, small_table, terms


@dataclass
class LinearFit:
    """A fitted linear model and the slots it was fitted on."""

    model: LinearRegressionModel
    slots: list[str]

    @property
    def weights(self) -> list[float]:
        return [float(v) for v in self.model.coefficients.toArray()]

    @property
    def intercept(self) -> float:
        return float(self.model.intercept)

    @property
    def iterations(self) -> int:
        return int(self.model.summary.totalIterations)

    def prediction(self) -> Column:
        """``b + w.x`` over the slot columns."""
        return linear_score(self.slots, self.weights, self.intercept)

    def coefficients(self, spark) -> DataFrame:
        """One row per term: the slots in order, then 'intercept'."""
        values = [*self.weights, self.intercept]
        return small_table(spark, list(zip(terms(self.slots), values)), "term string, estimate double")

    def trace(self, spark) -> DataFrame:
        """Objective at each iteration, 0 (the start) to the last."""
        history = list(self.model.summary.objectiveHistory)
        return small_table(
            spark, [(i, float(v)) for i, v in enumerate(history)], "iteration int, objective double"
        )


def fit_linear(
    df: DataFrame,
    features_col: str,
    label: str,
    slots: Sequence[str],
    max_iter: int = 10,
    reg_param: float = 0.3,
    elastic_net_param: float = 0.5,
    weight: str | None = None,
) -> LinearFit:
    """Fit elastic-net least squares of ``label`` on the vector ``features_col``.

    ``weight`` names the column with the number of rows that each row stands for.
    """
    estimator = LinearRegression(
        featuresCol=features_col,
        labelCol=label,
        maxIter=max_iter,
        regParam=reg_param,
        elasticNetParam=elastic_net_param,
        solver="normal",
    )
    if weight:
        estimator = estimator.setWeightCol(weight)
    model = estimator.fit(df.withColumn(label, F.col(label).cast("double")))
    return LinearFit(model, list(slots))


def regression_metrics(df: DataFrame, label: str, prediction: str) -> DataFrame:
    """``rows, rmse, r2`` of predictions over ``df`` in one aggregation.

    ``r2 = 1 - SSE / SST`` with the mean over the same rows; the total sum of
    squares comes from the numerically stable population variance.
    """
    err = F.col(label).cast("double") - F.col(prediction)
    agg = df.agg(
        F.count("*").alias("rows"),
        F.sum(err * err).alias("sse"),
        F.var_pop(F.col(label).cast("double")).alias("var_y"),
    )
    return agg.select(
        "rows",
        F.sqrt(F.col("sse") / F.col("rows")).alias("rmse"),
        (F.lit(1.0) - F.col("sse") / (F.col("var_y") * F.col("rows"))).alias("r2"),
    )
