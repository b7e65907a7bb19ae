"""Scoring of pending (unlabelled) screenings with the model fitted on the
modelling set, follow-up outcomes, and the check of scores against them.

The preparation (category codes and bmi fill), the logistic model and its
best threshold are fitted once on the modelling set and never refitted on
pending rows.  A pending record is scorable when it passes the screening
checks other than the label and every category value has a code.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabularis.operators import curves
from tabularis.operators.clustering import nearest_center, centers
from tabularis.operators.features import FittedFeatures, assemble, with_vector
from tabularis.operators.logistic import LogisticScore
from tabularis.operators.models import small_table
from tabularis.operators.persist import SideOutputs, frozen, reused, written
from tabularis.plans.clusters import _kmeans
from tabularis.plans.logistic import ELASTIC_NET_PARAM, REG_PARAM, chosen_threshold, fit_binomial
from tabularis.plans.points import WEIGHT, modelling_points
from tabularis.plans.screening import KEY, LABEL, SLOTS, screening_checks
from tabularis.operators.validation import first_failure
from tabularis.operators.versions import one_per_key
from tabularis.sources.tables import read_table

REPORT_COLUMNS = ["followup_id", KEY, "reported_at", LABEL]
SCORED_COLUMNS = [KEY, "site_id", "screened_at", "score", "flagged"]


@dataclass
class PendingScorer:
    """Everything fixed on the modelling set before pending rows are scored."""

    fitted: FittedFeatures
    model: LogisticScore
    threshold: float
    kmeans_centers: list[list[float]] | None = None

    def with_reason(self, pending: DataFrame) -> DataFrame:
        """Add ``reason``: the first failing check, else 'unseen:<column>'."""
        return with_pending_reason(pending, self.fitted)

    def score(self, scorable: DataFrame) -> DataFrame:
        """Prepared slots, ``score`` and ``flagged`` of scorable rows."""
        prepared = self.fitted.transform(scorable, keep=["site_id", "screened_at"])
        return prepared.withColumn("score", self.model.score()).withColumn(
            "flagged", (F.col("score") >= F.lit(self.threshold)).cast("int")
        )

    def split(self, pending: DataFrame) -> tuple[DataFrame, DataFrame]:
        """``(scored, quarantine)`` of de-duplicated pending rows."""
        reasoned = self.with_reason(pending)
        scored = self.score(reasoned.where(F.col("reason").isNull())).select(*SCORED_COLUMNS)
        quarantine = reasoned.where(F.col("reason").isNotNull()).select(
            *pending.columns, "reason"
        )
        return scored, quarantine


def with_pending_reason(pending: DataFrame, fitted: FittedFeatures) -> DataFrame:
    """Add ``reason`` why a record cannot be prepared with ``fitted``; NULL for scorable ones."""
    checked = pending.withColumn("_invalid", first_failure(screening_checks(with_label=False)))
    checked, unseen = fitted.unseen_category(checked)
    reason = F.coalesce(F.col("_invalid"), F.concat(F.lit("unseen:"), unseen))
    return checked.withColumn("reason", reason).drop("_invalid")


def fit_pending_scorer(spark: SparkSession, folder: str, with_kmeans: bool = False) -> PendingScorer:
    """Fit preparation, logistic model and threshold on the modelling set."""
    with modelling_points(spark, folder, keep_rows=False) as pts:
        with ThreadPoolExecutor(max_workers=2) as pool:
            km = pool.submit(_kmeans, pts) if with_kmeans else None
            fit = fit_binomial(pts.distinct, weight=WEIGHT)
            kmeans_model = km.result() if km else None
        scored = pts.table.select(KEY, LABEL, fit.score().alias("score"))
        threshold, _ = chosen_threshold(curves.cumulative_counts(scored, "score", LABEL))
        return PendingScorer(pts.fitted, fit, threshold,
                             centers(kmeans_model) if kmeans_model else None)


def distinct_pending(spark: SparkSession, folder: str) -> DataFrame:
    """Pending rows with exact repeats collapsed to one row per record_id."""
    return one_per_key(read_table(spark, folder, "pending_screenings"), KEY)


def score_pending_screenings(spark: SparkSession, folder: str, output_dir: str | None = None) -> DataFrame:
    """Risk score and high-risk flag of every scorable pending record.

    Writes the scored table and the quarantine (with the reason of each
    record), see :class:`SideOutputs`; the returned table reads the written
    scored table back.
    """
    out = SideOutputs(spark, output_dir, "pending-scores")
    scorer = fit_pending_scorer(spark, folder)
    # Both tables read the de-duplicated rows; keep them so the scan and the
    # shuffle that collapses copies run once.
    with reused(distinct_pending(spark, folder)) as pending_rows:
        scored, quarantine = scorer.split(pending_rows)
        out.write(quarantine, "quarantine")
        return out.write(scored, "scored")


def kmeans_score_pending(spark: SparkSession, folder: str) -> DataFrame:
    """Nearest fitted k-means centre of each scorable pending record."""
    scorer = fit_pending_scorer(spark, folder, with_kmeans=True)
    reasoned = scorer.with_reason(distinct_pending(spark, folder))
    prepared = scorer.fitted.transform(reasoned.where(F.col("reason").isNull()))
    points = prepared.select(KEY, assemble(prepared, SLOTS))
    cid, dist = nearest_center("features", scorer.kmeans_centers)
    return points.select(KEY, cid.alias("cluster_id"), dist.alias("distance"))


def latest_followup_outcomes(spark: SparkSession, folder: str, output_dir: str | None = None,
                             before: str | None = None) -> DataFrame:
    """Current outcome per record from its follow-up reports, merged into those of an earlier run.

    Writes ``outcomes``, and ``reports`` with the reports seen, under the output
    folder (see :class:`SideOutputs`); ``before`` names the output folder of the
    run that is carried on.  Reports that it has seen already change nothing.
    """
    out = SideOutputs(spark, output_dir, "followup-outcomes")
    reports = read_table(spark, folder, "followups", REPORT_COLUMNS)
    if before:
        reports = reports.unionByName(spark.read.parquet(f"{before}/reports"))
    return out.write(followup_outcomes(out.write(reports.distinct(), "reports")), "outcomes")


def followup_outcomes(reports: DataFrame) -> DataFrame:
    """The outcome of each record that has one.

    The latest report with a non-NULL stroke wins (ties to the greater
    followup_id); ``reports`` counts all reports, ``conflicting`` flags
    disagreeing outcomes.
    """
    known = F.col("stroke").isNotNull()
    order = F.when(known, F.struct("reported_at", "followup_id"))
    agg = reports.groupBy(KEY).agg(
        F.max_by(F.struct("stroke", "reported_at"), order).alias("latest"),
        F.count("*").alias("reports"),
        F.min("stroke").alias("lo"),
        F.max("stroke").alias("hi"),
    )
    return agg.where(F.col("lo").isNotNull()).select(
        KEY,
        F.col("latest.stroke").alias("stroke"),
        F.col("latest.reported_at").alias("reported_at"),
        "reports",
        (F.col("lo") != F.col("hi")).alias("conflicting"),
    )


def pending_score_evaluation(spark: SparkSession, folder: str) -> DataFrame:
    """Scores of pending records checked against their later outcomes.

    ``matched, positives, auc, accuracy, flagged_rate`` over the inner join
    of the scored table with the current outcomes.
    """
    scored = score_pending_screenings(spark, folder)
    outcomes = followup_outcomes(read_table(spark, folder, "followups", REPORT_COLUMNS))
    joined = scored.join(outcomes.select(KEY, LABEL), KEY)
    auc = curves.roc_auc(curves.cumulative_counts(joined, "score", LABEL)).first()["auc"]
    totals = joined.agg(
        F.count("*").alias("matched"),
        F.sum((F.col(LABEL) == 1).cast("bigint")).alias("positives"),
        F.avg((F.col("flagged") == F.col(LABEL)).cast("double")).alias("accuracy"),
        F.avg(F.col("flagged").cast("double")).alias("flagged_rate"),
    ).first()
    return spark.createDataFrame(
        [(int(totals["matched"]), int(totals["positives"] or 0), auc, totals["accuracy"], totals["flagged_rate"])],
        "matched bigint, positives bigint, auc double, accuracy double, flagged_rate double",
    )


def per_site_logit_fit(spark: SparkSession, folder: str, parallelism: int = 8) -> DataFrame:
    """The binomial elastic-net model fitted separately for each site.

    Codes and fill are those of the whole modelling set.
    """
    with modelling_points(spark, folder, keep_rows=False, keep=["site_id"]) as pts:
        stored = written(pts.table.drop("features", "features_vec").where(F.col("site_id").isNotNull()), "per-site")
    return fit_each_site(stored, parallelism)


def fit_each_site(prepared: DataFrame, parallelism: int = 8) -> DataFrame:
    """``site_id, term, rows, estimate`` of the binomial model on each site's prepared rows.

    One aggregation solves most sites: all slopes are zero exactly when no
    slot's covariance with the label exceeds the L1 penalty times the slot's
    deviation, and the intercept is then the log-odds of the label.  Only the
    other sites are fitted, each as a distributed fit.  A site whose rows all
    share one stroke value gets NULL estimates.
    """
    spark, label = prepared.sparkSession, F.col(LABEL).cast("double")
    bound = REG_PARAM * ELASTIC_NET_PARAM
    sites = frozen(prepared.groupBy("site_id").agg(
        F.count("*").alias("rows"), F.avg(label).alias("rate"),
        *[(F.abs(F.covar_pop(label, F.col(s).cast("double"))) > bound * F.stddev_samp(s)).alias(s) for s in SLOTS],
    ).withColumn("mixed", (F.col("rate") > 0) & (F.col("rate") < 1)).withColumn(
        "sloped", F.col("mixed") & F.greatest(*[F.coalesce(F.col(s), F.lit(False)) for s in SLOTS])))
    log_odds = F.when(F.col("mixed"), F.log(F.try_divide("rate", 1 - F.col("rate"))))
    terms_ = F.array(*[F.struct(F.lit(s).alias("term"), F.when(F.col("mixed"), 0.0).alias("estimate")) for s in SLOTS],
                     F.struct(F.lit("intercept").alias("term"), log_odds.alias("estimate")))
    flat = sites.where("NOT sloped").select("site_id", "rows", F.explode(terms_).alias("t")).select(
        "site_id", "t.term", "rows", "t.estimate")

    def fit_site(row):
        own = prepared.where(F.col("site_id") == row.site_id)
        fit = fit_binomial(with_vector(own.select(*SLOTS, LABEL, assemble(own, SLOTS))))
        return [(row.site_id, t, row.rows, v) for t, v in zip([*SLOTS, "intercept"], [*fit.weights, fit.intercept])]

    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        fitted = [r for rows in pool.map(fit_site, sites.where("sloped").select("site_id", "rows").collect()) for r in rows]
    return flat.unionByName(small_table(spark, fitted, flat.schema)) if fitted else flat


# DuckDB SQL stating the current follow-up outcomes, for the tests.
LATEST_FOLLOWUP_OUTCOMES_SQL = """
WITH ranked AS (
  SELECT record_id, stroke, reported_at,
         row_number() OVER (PARTITION BY record_id ORDER BY reported_at DESC, followup_id DESC) AS rn
  FROM followups WHERE stroke IS NOT NULL
),
totals AS (
  SELECT record_id, count(*) AS reports, min(stroke) AS lo, max(stroke) AS hi
  FROM followups GROUP BY record_id
)
SELECT r.record_id, r.stroke, r.reported_at, t.reports, t.lo <> t.hi AS conflicting
FROM ranked r JOIN totals t ON t.record_id = r.record_id
WHERE r.rn = 1
"""
