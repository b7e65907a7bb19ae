"""Logistic regression of stroke on the nine slots over all modelling rows:
binomial and multinomial elastic-net fits, the objective trace, ROC and F1
curves, the best threshold and the decisions it gives.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabularis.operators import curves
from tabularis.operators.logistic import LogisticFit, MultinomialFit, fit_logistic, fit_multinomial
from tabularis.operators.persist import SideOutputs
from tabularis.plans.points import modelling_points
from tabularis.plans.screening import KEY, LABEL, SLOTS

# Elastic-net settings of the logistic models.  Fits run until they reach the minimum.
REG_PARAM = 0.3
ELASTIC_NET_PARAM = 0.8


def fit_binomial(rows: DataFrame, reg_param: float = REG_PARAM, weight: str | None = None) -> LogisticFit:
    return fit_logistic(rows, "features_vec", LABEL, SLOTS, reg_param=reg_param, elastic_net_param=ELASTIC_NET_PARAM,
                        weight=weight)


def _fit_softmax(rows: DataFrame) -> MultinomialFit:
    return fit_multinomial(rows, "features_vec", LABEL, SLOTS, reg_param=REG_PARAM, elastic_net_param=ELASTIC_NET_PARAM)


def _scored(fit: LogisticFit, rows: DataFrame) -> DataFrame:
    return rows.select(KEY, LABEL, fit.score().alias("score"))


def logit_fit(spark: SparkSession, folder: str, features: str | None = None) -> DataFrame:
    """Coefficients and intercept of the binomial fit."""
    with modelling_points(spark, folder, features) as pts:
        return fit_binomial(pts.table).coefficients(spark)


def logit_trace(spark: SparkSession, folder: str, features: str | None = None) -> DataFrame:
    """Penalised log-loss at each iteration of the binomial fit."""
    with modelling_points(spark, folder, features) as pts:
        return fit_binomial(pts.table).trace(spark)


def multinomial_fit(spark: SparkSession, folder: str, features: str | None = None) -> DataFrame:
    """Coefficient row and intercept per class of the softmax fit."""
    with modelling_points(spark, folder, features) as pts:
        return _fit_softmax(pts.table).coefficients(spark)


def _counts(spark: SparkSession, folder: str, features: str | None = None) -> curves.CumulativeCounts:
    with modelling_points(spark, folder, features) as pts:
        fit = fit_binomial(pts.table)
        return curves.cumulative_counts(_scored(fit, pts.table), "score", LABEL)


def roc_curve(spark: SparkSession, folder: str, features: str | None = None) -> DataFrame:
    """Exact ROC curve of the binomial scores, with its end points."""
    return curves.roc_curve(_counts(spark, folder, features))


def roc_auc(spark: SparkSession, folder: str, features: str | None = None) -> DataFrame:
    """Area under the exact ROC curve."""
    return curves.roc_auc(_counts(spark, folder, features))


def f1_by_threshold(spark: SparkSession, folder: str, features: str | None = None) -> DataFrame:
    """F1 at every distinct score, counting score >= threshold as positive."""
    return curves.f1_by_threshold(_counts(spark, folder, features))


def best_threshold(spark: SparkSession, folder: str, features: str | None = None) -> DataFrame:
    """The threshold with the highest F1 (the higher threshold on ties)."""
    return curves.best_threshold(curves.f1_by_threshold(_counts(spark, folder, features)))


def roc_curve_binned(spark: SparkSession, folder: str, features: str | None = None) -> DataFrame:
    """ROC curve thinned to at most 1,000 thresholds, points on the exact curve."""
    return curves.binned_roc(_counts(spark, folder, features))


def chosen_threshold(cc: curves.CumulativeCounts) -> tuple[float, float]:
    """``(threshold, f1)`` of the best threshold, as driver values."""
    row = curves.best_threshold(curves.f1_by_threshold(cc)).first()
    return float(row["threshold"]), float(row["f1"])


def decisions(scored: DataFrame, threshold: float) -> DataFrame:
    """0/1 decisions: 1 when the score is at or above the threshold."""
    return scored.withColumn("predicted", (F.col("score") >= F.lit(threshold)).cast("int"))


def apply_threshold(spark: SparkSession, folder: str, features: str | None = None) -> DataFrame:
    """Each row's score and its decision at the best threshold."""
    with modelling_points(spark, folder, features) as pts:
        fit = fit_binomial(pts.table)
        scored = _scored(fit, pts.table)
        threshold, _ = chosen_threshold(curves.cumulative_counts(scored, "score", LABEL))
        return decisions(scored, threshold).select(KEY, LABEL, "score", "predicted")


def logistic_regression_job(spark: SparkSession, folder: str, output_dir: str | None = None,
                            features: str | None = None) -> DataFrame:
    """The logistic regression run: one summary row.

    ``rows, iterations, auc, best_threshold, best_f1, predicted_positive``.
    Also writes the coefficients, the objective trace, the ROC and F1
    curves, the decisions and the multinomial coefficients (see
    :class:`SideOutputs`).
    The binomial and multinomial fits read the same kept rows and run
    concurrently.
    ``features`` names rows that were prepared before (see :func:`modelling_points`).
    """
    out = SideOutputs(spark, output_dir, "logistic-regression")
    with modelling_points(spark, folder, features) as pts:
        with ThreadPoolExecutor(max_workers=2) as pool:
            multi_future = pool.submit(_fit_softmax, pts.table)
            fit = fit_binomial(pts.table)
            multi = multi_future.result()
        scored = _scored(fit, pts.table)
        cc = curves.cumulative_counts(scored, "score", LABEL)
        auc = curves.roc_auc(cc).first()["auc"]
        threshold, f1 = chosen_threshold(cc)
        decided = decisions(scored, threshold)
        flagged = decided.agg(F.count("*").alias("rows"), F.sum("predicted").alias("pos")).first()
        out.write(fit.coefficients(spark), "coefficients")
        out.write(fit.trace(spark), "trace")
        out.write(curves.roc_curve(cc), "roc")
        out.write(curves.f1_by_threshold(cc), "f1")
        out.write(decided, "decisions")
        out.write(multi.coefficients(spark), "multinomial")
        row = (int(flagged["rows"]), fit.iterations, auc, threshold, f1, int(flagged["pos"] or 0))
        return spark.createDataFrame(
            [row],
            "rows bigint, iterations int, auc double, best_threshold double, best_f1 double, "
            "predicted_positive bigint",
        )
