"""How well the risk models predict: over the years, against each other and by penalty."""

from __future__ import annotations

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabularis.functions.hashing import keyed_bucket
from tabularis.operators.curves import auc_by_group
from tabularis.operators.joint_fits import Run, fit_elastic_nets, fit_ridge_glms
from tabularis.operators.logistic import StoredLogistic
from tabularis.operators.persist import SideOutputs, reused
from tabularis.operators.split import test_part, train_part
from tabularis.operators.trees import fit_classification_tree, fit_regression_tree, fit_slot_indexer
from tabularis.plans import glm, linear
from tabularis.plans.logistic import ELASTIC_NET_PARAM, fit_binomial
from tabularis.plans.points import WEIGHT, equal_points, modelling_points
from tabularis.plans.screening import KEY, LABEL, SLOTS, SPLIT_SEED, TREE_CLASSIFICATION_TRAIN_SHARE
from tabularis.plans.trees import MAX_CATEGORIES

PENALTIES = (0.3, 0.1, 0.03, 0.01, 0.003, 0.001)
FOLDS = 5
#: A larger penalty is preferred while its loss stays within this factor of the least.
LOSS_MARGIN = 1.0001


def yearly_backtest_job(spark: SparkSession, folder: str) -> DataFrame:
    """Scores of each year's screenings by a model fitted on the years before.

    ``year, train_rows, rows, positives, expected, auc``: ``expected`` is the
    sum of the scores, to compare with ``positives``.  There is one fit a year.
    """
    with modelling_points(spark, folder, keep_rows=False, keep=["screened_at"]) as pts:
        return _backtest(spark, pts.table.withColumn("year", F.year("screened_at")))


def _backtest(spark: SparkSession, rows: DataFrame) -> DataFrame:
    with reused(equal_points(rows, "year")) as points:
        return _yearly_scores(spark, points)


def _yearly_scores(spark: SparkSession, points: DataFrame) -> DataFrame:
    per_year = points.groupBy("year").agg(
        F.sum(WEIGHT).alias("rows"), F.sum(F.col(LABEL) * F.col(WEIGHT)).alias("positives")).orderBy("year").collect()
    before, totals = {}, (0, 0)
    for r in per_year:
        before[r.year] = totals
        totals = totals[0] + r.rows, totals[1] + r.positives
    fitted = [y for y, (n, ones) in before.items() if 0 < ones < n]
    runs = [Run(glm.REG_PARAM, frozenset(b for b in before if b < y)) for y in fitted]
    fits = dict(zip(fitted, fit_ridge_glms(points, SLOTS, LABEL, WEIGHT, "year", runs) if runs else []))
    score = F.lit(None).cast("double")
    for year, fit in fits.items():
        score = F.when(F.col("year") == year, fit.score()).otherwise(score)
    scored = points.select("year", LABEL, WEIGHT, score.alias("score")).where("score IS NOT NULL")
    expected = {r.year: r.expected for r in scored.groupBy("year").agg(
        F.sum(F.col("score") * F.col(WEIGHT)).alias("expected")).collect()}
    areas = {r.year: r.auc for r in auc_by_group(scored, ["year"], "score", LABEL, weight=WEIGHT).collect()}
    return spark.createDataFrame(
        [(r.year, before[r.year][0], r.rows, r.positives, expected.get(r.year), areas.get(r.year))
         for r in per_year if before[r.year][0]],
        "year int, train_rows bigint, rows bigint, positives bigint, expected double, auc double")


def compare_models_job(spark: SparkSession, folder: str) -> DataFrame:
    """Area under the ROC curve and Brier score of five models on the same held-out rows."""
    with modelling_points(spark, folder) as pts:
        indexed = fit_slot_indexer(pts.table, "features_vec", max_categories=MAX_CATEGORIES).transform(pts.table)
        train, test = (part(indexed, KEY, TREE_CLASSIFICATION_TRAIN_SHARE, SPLIT_SEED) for part in (train_part, test_part))
        by_class = fit_classification_tree(train.withColumn(LABEL, F.col(LABEL).cast("double")), "indexed_features", LABEL)
        by_mean = fit_regression_tree(train, "indexed_features", LABEL).setPredictionCol("leaf_mean")
        shares = vector_to_array("probability")
        scores = {
            "linear": linear.fit_rows(train).prediction(),
            "logistic": fit_binomial(train).score(),
            "glm": glm.fit_rows(train).mean(),
            "classification_tree": F.coalesce(F.get(shares, F.lit(1)), F.lit(0.0)),
            "regression_tree": F.col("leaf_mean"),
        }
        each = F.explode(F.array(*[F.struct(F.lit(m).alias("model"), s.alias("score")) for m, s in scores.items()]))
        scored = by_mean.transform(by_class.transform(test)).select(LABEL, each.alias("s")).select(LABEL, "s.model", "s.score")
        with reused(scored) as kept:
            errors = kept.groupBy("model").agg(F.avg((F.col("score") - F.col(LABEL)) ** 2).alias("brier"))
            found = auc_by_group(kept, ["model"], "score", LABEL).join(errors, "model")
            rows = found.select("model", "rows", "positives", "auc", "brier")
            return spark.createDataFrame(rows.collect(), rows.schema)


def tune_logistic_job(spark: SparkSession, folder: str, output_dir: str | None = None) -> DataFrame:
    """Cross-validated log-loss and area under the ROC curve for each penalty of the logistic model.

    The largest penalty with nearly the least loss is chosen and fitted again on
    all rows; its terms are written as table ``coefficients`` (see
    :class:`SideOutputs`).
    """
    out = SideOutputs(spark, output_dir, "tuned-logistic")
    with modelling_points(spark, folder, keep_rows=False) as pts:
        result, chosen = cross_validated(pts.table)
        out.write(refitted(pts.distinct, chosen).coefficients(spark), "coefficients")
        return spark.createDataFrame(result, "penalty double, log_loss double, auc double, chosen boolean")


def cross_validated(rows: DataFrame) -> tuple[list[tuple], float]:
    """``(penalty, log_loss, auc, chosen)`` of all penalties over prepared points, and the chosen penalty."""
    with reused(equal_points(rows.withColumn("fold", keyed_bucket(KEY, SPLIT_SEED) % FOLDS), "fold")) as points:
        return _by_penalty(points)


def refitted(points: DataFrame, penalty: float) -> StoredLogistic:
    """The model with the chosen penalty over all distinct points."""
    return fit_elastic_nets(points.withColumn("fold", F.lit(0)), SLOTS, LABEL, WEIGHT, "fold", [Run(penalty, frozenset({0}))],
                            ELASTIC_NET_PARAM)[0]


def _by_penalty(points: DataFrame) -> tuple[list[tuple], float]:
    runs = [(penalty, fold) for penalty in PENALTIES for fold in range(FOLDS)]
    fits = fit_elastic_nets(points, SLOTS, LABEL, WEIGHT, "fold", [Run(p, frozenset(range(FOLDS)) - {f}) for p, f in runs],
                            ELASTIC_NET_PARAM)
    # Each row is scored by the models that did not see it, one for each penalty.
    unseen = {p: F.coalesce(*[F.when(F.col("fold") == f, fit.score()) for (q, f), fit in zip(runs, fits) if q == p])
              for p in PENALTIES}
    each = F.explode(F.array(*[F.struct(F.lit(p).alias("penalty"), s.alias("score")) for p, s in unseen.items()]))
    scored = points.select(LABEL, "fold", WEIGHT, each.alias("s")).select(LABEL, "fold", WEIGHT, "s.penalty", "s.score")
    with reused(scored) as kept:
        loss = -F.log(F.when(F.col(LABEL) == 1, F.col("score")).otherwise(1 - F.col("score")))
        losses = {r.penalty: r.loss for r in kept.groupBy("penalty").agg(
            (F.sum(loss * F.col(WEIGHT)) / F.sum(WEIGHT)).alias("loss")).collect()}
        areas = {r.penalty: r.auc for r in auc_by_group(kept, ["penalty", "fold"], "score", LABEL, weight=WEIGHT).groupBy("penalty").agg(
            F.avg("auc").alias("auc")).collect()}
    chosen = max(p for p in PENALTIES if losses[p] <= LOSS_MARGIN * min(losses.values()))
    return [(p, losses[p], areas[p], p == chosen) for p in PENALTIES], chosen
