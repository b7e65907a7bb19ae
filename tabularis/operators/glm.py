"""Penalised binomial GLM with logit link on Spark ML, with inference.

Spark's ``GeneralizedLinearRegression`` solves by iteratively reweighted
least squares: each iteration is one distributed pass that builds a weighted
Gram matrix (at most 4096 features) and a small solve on the Spark driver.
The L2 penalty is applied to the unscaled slopes inside every weighted step,
so at the fixed point ``sum(y - mu) = 0`` and
``sum((y - mu) x_j) = lam * W * beta_j`` with ``W = sum mu(1 - mu)``.  This
is not the logistic regression objective with an L2 term.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.regression import GeneralizedLinearRegression, GeneralizedLinearRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabularis.operators.models import linear_score, sigmoid, small_table, terms


@dataclass
class GlmFit:
    """A fitted binomial GLM and the slots it was fitted on."""

    model: GeneralizedLinearRegressionModel
    slots: list[str]

    @property
    def weights(self) -> list[float]:
        return [float(v) for v in self.model.coefficients.toArray()]

    @property
    def intercept(self) -> float:
        return float(self.model.intercept)

    @property
    def iterations(self) -> int:
        return int(self.model.summary.numIterations)

    def mean(self) -> Column:
        """mu = p(label = 1) for the slot columns."""
        return sigmoid(linear_score(self.slots, self.weights, self.intercept))

    def coefficients(self, spark) -> DataFrame:
        values = [*self.weights, self.intercept]
        return small_table(spark, list(zip(terms(self.slots), values)), "term string, estimate double")

    def inference(self, spark) -> DataFrame:
        """Standard error, t value and two-sided normal p value per term.

        The covariance is the inverse of the penalised weighted Gram matrix,
        dispersion 1; the intercept comes last.
        """
        s = self.model.summary
        estimates = [*self.weights, self.intercept]
        rows = zip(terms(self.slots), estimates, s.coefficientStandardErrors, s.tValues, s.pValues)
        return small_table(
            spark,
            [(t, float(e), float(se), float(tv), float(pv)) for t, e, se, tv, pv in rows],
            "term string, estimate double, std_error double, t_value double, p_value double",
        )

    def fit_stats(self, spark) -> DataFrame:
        """Dispersion, null and residual deviance with degrees of freedom, AIC."""
        s = self.model.summary
        row = (
            float(s.dispersion),
            float(s.nullDeviance),
            int(s.residualDegreeOfFreedomNull),
            float(s.deviance),
            int(s.residualDegreeOfFreedom),
            float(s.aic),
        )
        return small_table(
            spark,
            [row],
            "dispersion double, null_deviance double, null_df bigint, deviance double, "
            "residual_df bigint, aic double",
        )


def deviance_residual(label: Column | str, mu: Column) -> Column:
    """``sign(y - mu) sqrt(-2 (y ln mu + (1 - y) ln(1 - mu)))`` for a 0/1 y."""
    y = (F.col(label) if isinstance(label, str) else label).cast("double")
    loglik = F.when(y == 1.0, F.log(mu)).otherwise(F.log(F.lit(1.0) - mu))
    return F.signum(y - mu) * F.sqrt(F.lit(-2.0) * loglik)


def fit_glm(
    df: DataFrame,
    features_col: str,
    label: str,
    slots: Sequence[str],
    reg_param: float = 0.3,
    max_iter: int = 200,
    tol: float = 1e-10,
    weight: str | None = None,
) -> GlmFit:
    """Fit an L2-penalised binomial GLM with logit link of a 0/1 ``label``, up to its fixed point.

    ``weight`` names the column with the number of rows that each row stands
    for; degrees of freedom still count the rows given.
    """
    estimator = GeneralizedLinearRegression(
        featuresCol=features_col,
        labelCol=label,
        family="binomial",
        link="logit",
        maxIter=max_iter,
        regParam=reg_param,
        tol=tol,
    )
    if weight:
        estimator = estimator.setWeightCol(weight)
    model = estimator.fit(df.withColumn(label, F.col(label).cast("double")))
    return GlmFit(model, list(slots))
