"""Risk scores of pending records in use: true stroke rates, reasons, their error and whom to call first.

The model is the logistic one whose penalty is chosen by cross-validation.  It
and its preparation are fitted on the modelling set and never on pending records.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabularis.operators.calibration import calibrated, fit_calibration
from tabularis.operators.curves import auc_by_group
from tabularis.operators.features import FittedFeatures
from tabularis.operators.logistic import LogisticScore
from tabularis.operators.persist import SideOutputs, reused, written
from tabularis.operators.resampling import resampled_areas
from tabularis.plans.evaluation import cross_validated, refitted
from tabularis.plans.pending import REPORT_COLUMNS, distinct_pending, followup_outcomes, with_pending_reason
from tabularis.plans.points import WEIGHT, modelling_points
from tabularis.plans.screening import KEY, LABEL, SLOTS
from tabularis.sources.tables import read_table

#: Columns of a pending record that are kept beside its slots.
KEPT = ["site_id", "age", "gender", "Residence_type"]
#: Patients on a site's list.
LIST_LENGTH = 50


@dataclass
class RiskModel:
    """The tuned model, its preparation and the mean of each slot over the modelling set."""

    fitted: FittedFeatures
    model: LogisticScore
    means: dict[str, float]

    def scored(self, spark: SparkSession, folder: str) -> DataFrame:
        """Slots, ``KEPT`` columns and ``score`` of every scorable pending record, as a written table."""
        pending = with_pending_reason(distinct_pending(spark, folder), self.fitted).where("reason IS NULL")
        return written(self.fitted.transform(pending, keep=KEPT).withColumn("score", self.model.score()), "risk-scores")

    def reasons(self) -> Column:
        """One struct ``(rank, slot, slot_value, contribution)`` per slot, the slot that raises the risk most first."""
        parts = []
        for k, (slot, weight) in enumerate(zip(SLOTS, self.model.weights)):
            contribution = F.lit(weight) * (F.col(slot) - F.lit(self.means[slot])) + 0.0  # no negative zero
            parts.append(F.struct((-contribution + 0.0).alias("falling"), F.lit(k).alias("k"), F.lit(slot).alias("slot"),
                                  F.col(slot).alias("slot_value"), contribution.alias("contribution")))
        return F.transform(F.array_sort(F.array(*parts)), lambda p, i: F.struct(
            (i + 1).cast("int").alias("rank"), p["slot"].alias("slot"), p["slot_value"].alias("slot_value"),
            p["contribution"].alias("contribution")))


def fit_risk_model(spark: SparkSession, folder: str) -> RiskModel:
    with modelling_points(spark, folder, keep_rows=False) as pts:
        fit = refitted(pts.distinct, cross_validated(pts.table)[1])
        means = pts.distinct.agg(*[(F.sum(F.col(s).cast("double") * F.col(WEIGHT)) / F.sum(WEIGHT)).alias(s) for s in SLOTS]).first().asDict()
        return RiskModel(pts.fitted, fit, means)


def _outcomes(spark: SparkSession, folder: str) -> DataFrame:
    return followup_outcomes(read_table(spark, folder, "followups", REPORT_COLUMNS)).select(KEY, LABEL)


def known_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The scored pending records whose outcome is known, with ``stroke``."""
    return fit_risk_model(spark, folder).scored(spark, folder).join(_outcomes(spark, folder), KEY)


def calibrate_risk_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Each scorable pending record's score and the stroke rate that it stands for, learned from later outcomes."""
    scored = fit_risk_model(spark, folder).scored(spark, folder)
    return _calibrated(scored, _outcomes(spark, folder)).select(KEY, "score", "calibrated")


def _calibrated(scored: DataFrame, outcomes: DataFrame) -> DataFrame:
    return calibrated(scored, fit_calibration(scored.join(outcomes, KEY), "score", LABEL), "score", "calibrated")


def auc_confidence(spark: SparkSession, folder: str) -> DataFrame:
    """Area under the ROC curve over pending records with a known outcome, and its 95 percent range."""
    with reused(known_scores(spark, folder).select("score", LABEL)) as known:
        return area_range(known)


def area_range(known: DataFrame) -> DataFrame:
    """``positives, negatives, auc, std_error, lower, upper`` of rows with ``score`` and ``stroke``.

    The range comes from random resamples of the rows and always holds the area
    itself; the doubles are NULL when all rows have the same outcome.
    """
    spark = known.sparkSession
    area = (auc_by_group(known, [], "score", LABEL).collect() or [None])[0]
    positives, rows, auc = (area.positives or 0, area.rows or 0, area.auc) if area else (0, 0, None)
    spread = (None, None, None)
    if auc is not None:
        spread = resampled_areas(known, "score", LABEL).agg(
            F.stddev("auc"), F.percentile("auc", F.lit(0.025)), F.percentile("auc", F.lit(0.975))).first()
    error, lower, upper = spread
    row = (positives, rows - positives, auc, error, None if auc is None else min(lower, auc), None if auc is None else max(upper, auc))
    return spark.createDataFrame([row], "positives bigint, negatives bigint, auc double, std_error double, lower double, upper double")


def explain_pending_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How much each slot of a pending record raises its log-odds above those of the average record."""
    risk = fit_risk_model(spark, folder)
    return risk.scored(spark, folder).select(KEY, F.explode(risk.reasons()).alias("r")).select(
        KEY, "r.slot", "r.slot_value", "r.contribution", "r.rank")


def audit_scores_by_group(spark: SparkSession, folder: str) -> DataFrame:
    """Expected and true stroke rate, and the area under the ROC curve, for groups of patients with known outcomes."""
    sites = read_table(spark, folder, "sites", ["site_id", "region"])
    return scores_by_group(known_scores(spark, folder).join(sites, "site_id", "left"))


def scores_by_group(known: DataFrame) -> DataFrame:
    """``attribute, value`` and the figures of each group; a record is in one group of every attribute."""
    decade = F.when((F.col("age") >= 0) & (F.col("age") < float("inf")), (F.floor(F.col("age") / 10) * 10).cast("string"))
    values = {"gender": F.col("gender"), "Residence_type": F.col("Residence_type"), "region": F.col("region"), "age_decade": decade}
    each = F.explode(F.array(*[F.struct(F.lit(a).alias("attribute"), v.alias("value")) for a, v in values.items()]))
    with reused(known.select("score", LABEL, each.alias("g")).select("g.attribute", "g.value", "score", LABEL)) as rows:
        means = rows.groupBy("attribute", "value").agg(F.avg("score").alias("mean_score")).select(
            F.struct("attribute", "value").alias("g"), "mean_score")
        areas = auc_by_group(rows, ["attribute", "value"], "score", LABEL)
        found = areas.join(means, F.struct("attribute", "value").eqNullSafe(F.col("g"))).select(
            "attribute", "value", F.col("rows").alias("records"), F.col("positives").alias("strokes"),
            (F.col("positives") / F.col("rows")).alias("stroke_rate"), "mean_score", "auc")
        return written(found, "score-audit")


def followup_worklist_job(spark: SparkSession, folder: str, output_dir: str | None = None) -> DataFrame:
    """The pending patients of each site to call first: the highest risks without a known outcome.

    Each comes with the slot that raises its risk most.  Writes table ``worklist``
    partitioned by site (see :class:`SideOutputs`), so one site's list is read alone.
    """
    risk = fit_risk_model(spark, folder)
    scored, outcomes = risk.scored(spark, folder), _outcomes(spark, folder)
    first = Window.partitionBy("site_id").orderBy(F.desc("score"), KEY)
    listed = _calibrated(scored, outcomes).join(outcomes, KEY, "left_anti").withColumn("rank", F.row_number().over(first)).where(
        F.col("rank") <= LIST_LENGTH)
    worklist = listed.select("site_id", "rank", KEY, "score", "calibrated", risk.reasons()[0]["slot"].alias("main_reason"))
    out = SideOutputs(spark, output_dir, "followup-worklist")
    return out.write(worklist, "worklist", partition_by="site_id").select(*worklist.columns)
