"""Generalized linear model of stroke on the nine slots over all modelling
rows: an L2-penalised binomial fit with logit link, its inference, fit
statistics and deviance residuals.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabularis.operators.glm import GlmFit, deviance_residual, fit_glm
from tabularis.operators.persist import SideOutputs
from tabularis.plans.points import modelling_points
from tabularis.plans.screening import KEY, LABEL, SLOTS

# Settings of the generalized linear model.
REG_PARAM = 0.3
SIGNIFICANCE = 0.05


def fit_rows(rows: DataFrame, weight: str | None = None) -> GlmFit:
    return fit_glm(rows, "features_vec", LABEL, SLOTS, REG_PARAM, weight=weight)


def _residuals(fit: GlmFit, rows: DataFrame) -> DataFrame:
    mu = fit.mean()
    return rows.select(KEY, LABEL, mu.alias("mu"), deviance_residual(LABEL, mu).alias("deviance_residual"))


def glm_fit(spark: SparkSession, folder: str, features: str | None = None) -> DataFrame:
    """Coefficients and intercept of the binomial GLM."""
    with modelling_points(spark, folder, features) as pts:
        return fit_rows(pts.table).coefficients(spark)


def glm_inference(spark: SparkSession, folder: str, features: str | None = None) -> DataFrame:
    """Standard error, t value and p value of every GLM term."""
    with modelling_points(spark, folder, features) as pts:
        return fit_rows(pts.table).inference(spark)


def glm_fit_stats(spark: SparkSession, folder: str, features: str | None = None) -> DataFrame:
    """Dispersion, deviances with degrees of freedom, and AIC."""
    with modelling_points(spark, folder, features) as pts:
        return fit_rows(pts.table).fit_stats(spark)


def glm_residuals(spark: SparkSession, folder: str, features: str | None = None) -> DataFrame:
    """Fitted mean and deviance residual of every modelling row."""
    with modelling_points(spark, folder, features) as pts:
        return _residuals(fit_rows(pts.table), pts.table)


def glm_job(spark: SparkSession, folder: str, output_dir: str | None = None,
            features: str | None = None) -> DataFrame:
    """The GLM run: ``rows, iterations, deviance, aic, significant``.

    ``significant`` counts slope terms with p below 0.05.  Also writes
    coefficients, inference, fit statistics and deviance residuals (see
    :class:`SideOutputs`).
    ``features`` names rows that were prepared before (see :func:`modelling_points`).
    """
    out = SideOutputs(spark, output_dir, "glm")
    with modelling_points(spark, folder, features) as pts:
        fit = fit_rows(pts.table)
        inference = fit.inference(spark)
        stats = fit.fit_stats(spark)
        s = stats.first()
        significant = inference.where(
            (F.col("term") != "intercept") & (F.col("p_value") < SIGNIFICANCE)
        ).count()
        rows = int(s["null_df"]) + 1
        out.write(fit.coefficients(spark), "coefficients")
        out.write(inference, "inference")
        out.write(stats, "fit_stats")
        out.write(_residuals(fit, pts.table), "residuals")
        return spark.createDataFrame(
            [(rows, fit.iterations, float(s["deviance"]), float(s["aic"]), int(significant))],
            "rows bigint, iterations int, deviance double, aic double, significant int",
        )
