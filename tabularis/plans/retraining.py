"""Retraining with pending records whose outcome has become known."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabularis.functions.hashing import keyed_bucket
from tabularis.operators.curves import auc_by_group
from tabularis.operators.features import FittedFeatures, fit_features
from tabularis.operators.joint_fits import Run, fit_elastic_nets
from tabularis.operators.logistic import StoredLogistic
from tabularis.operators.models import small_table
from tabularis.operators.persist import SideOutputs, reused
from tabularis.plans.evaluation import cross_validated
from tabularis.plans.logistic import ELASTIC_NET_PARAM
from tabularis.plans.pending import LATEST_FOLLOWUP_OUTCOMES_SQL, REPORT_COLUMNS, distinct_pending, followup_outcomes
from tabularis.plans.points import WEIGHT, equal_points, modelling_points
from tabularis.plans.screening import (
    FEATURES_CTE, KEY, LABEL, MODEL_COLUMNS, MODELLING_SET_SQL, REASON_SQL, SCREENING_SPEC, SLOTS, SPLIT_SEED, modelling_set,
    with_screening_reason,
)
from tabularis.sources.tables import read_table

#: Percent of the records with a later outcome that the retrained model learns from; the others test both models.
LEARNED_SHARE = 40


def build_retraining_set(spark: SparkSession, folder: str, output_dir: str | None = None) -> DataFrame:
    """Prepared features of the modelling set and of pending records with an outcome.

    ``source`` says where a row comes from ('screening' or 'followup'); a record
    found in both keeps both rows.  Category codes and the bmi fill are learned
    afresh over all rows.  Writes table ``features`` (see :class:`SideOutputs`)
    and returns it.
    """
    return _retraining_features(spark, folder, SideOutputs(spark, output_dir, "retraining-set"))[0]


def _retraining_features(spark: SparkSession, folder: str, out: SideOutputs) -> tuple[DataFrame, FittedFeatures]:
    outcomes = followup_outcomes(read_table(spark, folder, "followups", REPORT_COLUMNS)).select(KEY, LABEL)
    known = with_screening_reason(distinct_pending(spark, folder).join(outcomes, KEY)).where("reason IS NULL")
    rows = modelling_set(spark, folder).select(F.lit("screening").alias("source"), *MODEL_COLUMNS).unionByName(
        known.select(F.lit("followup").alias("source"), *MODEL_COLUMNS))
    # Only what the features are made of is kept, so that no other column goes through the merges.
    with reused(rows.select("source", KEY, *[s.source for s in SCREENING_SPEC.slots], LABEL)) as kept:
        fitted = fit_features(kept, SCREENING_SPEC)
        prepared = fitted.transform(kept, keep=["source"])
        return out.write(prepared.select("source", *[c for c in prepared.columns if c != "source"]), "features"), fitted


def retrain_risk_model_job(spark: SparkSession, folder: str, output_dir: str | None = None) -> DataFrame:
    """The current risk model against one that also learned from later outcomes, on outcomes neither has seen.

    The one with the lower log-loss is ``chosen``, the current one if equal.
    Writes it (see :func:`stored_risk_model`) and the features to the output
    folder, see :class:`SideOutputs`.
    """
    out = SideOutputs(spark, output_dir, "retrained-model")
    with modelling_points(spark, folder, keep_rows=False) as pts:
        penalty = cross_validated(pts.table)[1]
    features, fitted = _retraining_features(spark, folder, out)
    result, fits = compared_models(features, penalty)
    best = next(r[0] for r in result if r[-1])
    out.write(fits[best].coefficients(spark), "coefficients")
    out.write(fitted.codes, "codes")
    out.write(small_table(spark, list(fitted.fills.items()), "slot string, fill int"), "fills")
    return spark.createDataFrame(result, "model string, train_rows bigint, test_rows bigint, positives bigint, "
                                         "log_loss double, auc double, chosen boolean")


def compared_models(rows: DataFrame, penalty: float) -> tuple[list[tuple], dict]:
    """Result rows and fits of the current and the retrained model over prepared rows with their ``source``."""
    test = (F.col("source") == "followup") & (keyed_bucket(KEY, SPLIT_SEED) >= LEARNED_SHARE)
    with reused(equal_points(rows.withColumn("test", test), "source", "test")) as points:
        return _compared(points, penalty)


def _compared(points: DataFrame, penalty: float) -> tuple[list[tuple], dict]:
    parts = {"current": points.where("source = 'screening'"), "retrained": points.where("NOT test")}
    group = F.when(F.col("source") == "screening", 0).when(~F.col("test"), 1).otherwise(2)
    fits = dict(zip(parts, fit_elastic_nets(points.withColumn("group", group), SLOTS, LABEL, WEIGHT, "group", [
        Run(penalty, frozenset({0})), Run(penalty, frozenset({0, 1}))], ELASTIC_NET_PARAM)))
    each = F.explode(F.array(*[F.struct(F.lit(m).alias("model"), f.score().alias("score")) for m, f in fits.items()]))
    scored = points.where("test").select(LABEL, WEIGHT, each.alias("s")).select(LABEL, WEIGHT, "s.model", "s.score")
    loss = -F.log(F.when(F.col(LABEL) == 1, F.col("score")).otherwise(1 - F.col("score")))
    losses = {r.model: r.loss for r in scored.groupBy("model").agg(
        (F.sum(loss * F.col(WEIGHT)) / F.sum(WEIGHT)).alias("loss")).collect()}
    found = {r.model: r for r in auc_by_group(scored, ["model"], "score", LABEL, weight=WEIGHT).collect()}
    best = "retrained" if losses and losses["retrained"] < losses["current"] else "current"
    tested = {m: (found[m].rows, found[m].positives, losses[m], found[m].auc) if found else (0, 0, None, None) for m in parts}
    return [(m, part.agg(F.coalesce(F.sum(WEIGHT), F.lit(0))).first()[0], *tested[m], m == best) for m, part in parts.items()], fits


def stored_risk_model(spark: SparkSession, folder: str) -> tuple[FittedFeatures, StoredLogistic]:
    """Preparation and model that :func:`retrain_risk_model_job` wrote to ``folder``, to score later records with."""
    fills = {r.slot: r.fill for r in spark.read.parquet(f"{folder}/fills").collect()}
    fitted = FittedFeatures(SCREENING_SPEC, spark.read.parquet(f"{folder}/codes"), fills)
    return fitted, StoredLogistic.read(spark.read.parquet(f"{folder}/coefficients"), SLOTS)


# The same table in DuckDB SQL over the raw tables; odd keys stand for follow-ups.
BUILD_RETRAINING_SET_SQL = f"""
WITH known AS (
  SELECT p.*, o.stroke FROM (SELECT DISTINCT * FROM pending_screenings) p
  JOIN ({LATEST_FOLLOWUP_OUTCOMES_SQL}) o ON o.record_id = p.record_id
), ms AS (
  SELECT * REPLACE (2 * record_id AS record_id) FROM ({MODELLING_SET_SQL})
  UNION ALL BY NAME SELECT * REPLACE (2 * record_id + 1 AS record_id) FROM known WHERE ({REASON_SQL}) IS NULL
), {FEATURES_CTE}
SELECT CASE WHEN record_id % 2 = 0 THEN 'screening' ELSE 'followup' END AS source,
       * REPLACE (record_id // 2 AS record_id) FROM prepared
"""
