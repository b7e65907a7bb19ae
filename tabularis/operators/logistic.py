"""Elastic-net logistic regression on Spark ML, with its reports as tables.

The binomial objective is the mean log-loss plus
``lam (alpha sum|v_j| + (1-alpha)/2 sum v_j^2)`` with ``v_j = w_j s_j`` and
``s_j`` the sample standard deviation of slot j; the intercept is not
penalised.  Gradients are summed with a tree aggregation over the rows and
the quasi-Newton step runs on the Spark driver, so the driver only ever holds
model-sized vectors.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabularis.operators.models import linear_score, sigmoid, small_table, terms


class LogisticScore:
    """What ``slots``, ``weights`` and ``intercept`` of a binomial model give."""

    def score(self) -> Column:
        """p(label = 1) for the slot columns."""
        return sigmoid(linear_score(self.slots, self.weights, self.intercept))

    def coefficients(self, spark) -> DataFrame:
        values = [*self.weights, self.intercept]
        return small_table(spark, list(zip(terms(self.slots), values)), "term string, estimate double")


@dataclass
class StoredLogistic(LogisticScore):
    """A binomial model read back from its table of coefficients."""

    slots: list[str]
    weights: list[float]
    intercept: float

    @classmethod
    def read(cls, coefficients: DataFrame, slots: Sequence[str]) -> StoredLogistic:
        estimates = {r.term: r.estimate for r in coefficients.collect()}
        return cls(list(slots), [estimates[s] for s in slots], estimates["intercept"])


@dataclass
class LogisticFit(LogisticScore):
    """A fitted binomial logistic model and the slots it was fitted on."""

    model: LogisticRegressionModel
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

    def trace(self, spark) -> DataFrame:
        history = list(self.model.summary.objectiveHistory)
        return small_table(
            spark, [(i, float(v)) for i, v in enumerate(history)], "iteration int, objective double"
        )


@dataclass
class MultinomialFit:
    """A fitted softmax model: one coefficient row and intercept per class."""

    model: LogisticRegressionModel
    slots: list[str]

    def coefficients(self, spark) -> DataFrame:
        matrix = self.model.coefficientMatrix.toArray()
        intercepts = self.model.interceptVector.toArray()
        rows = []
        for k in range(matrix.shape[0]):
            values = [*[float(v) for v in matrix[k]], float(intercepts[k])]
            rows.extend((k, t, v) for t, v in zip(terms(self.slots), values))
        return small_table(spark, rows, "class_id int, term string, estimate double")


#: A limit that only guards against a fit without end, and the change of the objective at which a fit stops.
MAX_ITER = 500
TOLERANCE = 1e-10


def _weighted_penalty(df: DataFrame, weight: str, reg_param: float, elastic_net_param: float) -> tuple[float, float]:
    """Penalty and mixing by which points with a ``weight`` give the fit of as many single rows.

    Spark divides the squared deviations of weighted points by ``W - sum(w^2) / W``, not
    by ``W - 1``, which stretches all deviations, and so the penalised slopes, alike.
    """
    w = F.col(weight).cast("double")
    total, squares = df.agg(F.sum(w), F.sum(w * w)).first()
    if not reg_param or not total or total <= 1 or squares >= total * total:
        return reg_param, elastic_net_param
    stretch = ((total - 1) / (total - squares / total)) ** 0.5
    absolute, squared = reg_param * elastic_net_param / stretch, reg_param * (1 - elastic_net_param) / stretch**2
    return absolute + squared, absolute / (absolute + squared)


def _estimator(features_col, label, max_iter, reg_param, elastic_net_param, family):
    return LogisticRegression(
        featuresCol=features_col,
        labelCol=label,
        maxIter=max_iter,
        tol=TOLERANCE,
        regParam=reg_param,
        elasticNetParam=elastic_net_param,
        family=family,
    )


def fit_logistic(
    df: DataFrame,
    features_col: str,
    label: str,
    slots: Sequence[str],
    max_iter: int = MAX_ITER,
    reg_param: float = 0.3,
    elastic_net_param: float = 0.8,
    weight: str | None = None,
) -> LogisticFit:
    """Fit a binomial elastic-net logistic model of a 0/1 ``label``.

    ``weight`` names the column with the number of rows that each row stands for.
    """
    if weight:
        reg_param, elastic_net_param = _weighted_penalty(df, weight, reg_param, elastic_net_param)
    est = _estimator(features_col, label, max_iter, reg_param, elastic_net_param, "binomial")
    if weight:
        est = est.setWeightCol(weight)
    model = est.fit(df.withColumn(label, F.col(label).cast("double")))
    return LogisticFit(model, list(slots))


def fit_multinomial(
    df: DataFrame,
    features_col: str,
    label: str,
    slots: Sequence[str],
    max_iter: int = MAX_ITER,
    reg_param: float = 0.3,
    elastic_net_param: float = 0.8,
) -> MultinomialFit:
    """Fit a softmax elastic-net model; classes are the label values 0..k-1."""
    est = _estimator(features_col, label, max_iter, reg_param, elastic_net_param, "multinomial")
    model = est.fit(df.withColumn(label, F.col(label).cast("double")))
    return MultinomialFit(model, list(slots))
