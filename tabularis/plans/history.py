"""Screenings over time: late feeds, returning patients and what resubmissions corrected."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabularis.operators.quantiles import group_quantiles
from tabularis.plans.screening import KEY, LABEL, LATEST_SCREENING_VERSIONS_SQL, current_screenings
from tabularis.sources.tables import read_table

DELAY_QUANTILES = {"p50_hours": 0.5, "p90_hours": 0.9, "p99_hours": 0.99}
_MINUTE = 60_000_000
_HOUR = 60 * _MINUTE


def _micros(time: str):
    return F.unix_micros(F.col(time).cast("timestamp"))


def site_feed_latency(spark: SparkSession, folder: str) -> DataFrame:
    """Delay between screening and delivery per site and month of delivery, in hours.

    Exact repeats count once, resubmissions again.  Unknown and NULL sites have
    rows of their own.
    """
    rows = read_table(spark, folder, "screenings", [KEY, "site_id", "screened_at", "received_at"])
    deliveries = rows.distinct().select(
        "site_id", F.trunc("received_at", "month").alias("month"), (_micros("received_at") - _micros("screened_at")).alias("delay"))
    found = group_quantiles(deliveries, ["site_id", "month"], "delay", DELAY_QUANTILES, width=_MINUTE)
    return found.select("site_id", "month", F.col("n").alias("deliveries"), *[(F.col(q) / _HOUR).alias(q) for q in DELAY_QUANTILES])


def patient_revisit_history(spark: SparkSession, folder: str) -> DataFrame:
    """Number, first and last of each patient's screenings, and how often the label changed between them.

    Visits are summed up per patient and month first and the months then put in
    order, so a reference that very many records share is spread over many tasks.
    """
    visits = current_screenings(spark, folder, [KEY, "patient_ref", "screened_at", "received_at", LABEL]).where(
        F.col("patient_ref").isNotNull()).withColumn("month", F.trunc("screened_at", "month"))
    place = F.struct("screened_at", KEY)

    def changed(before, now):
        return (before.isNotNull() & ~before["label"].eqNullSafe(now)).cast("bigint")

    in_month = Window.partitionBy("patient_ref", "month").orderBy("screened_at", KEY)
    before = F.lag(F.struct(F.col(LABEL).alias("label"))).over(in_month)
    visit = F.struct("screened_at", F.col(LABEL).alias("label"))
    months = visits.withColumn("changed", changed(before, F.col(LABEL))).groupBy("patient_ref", "month").agg(
        F.count("*").alias("visits"), F.sum("changed").alias("changes"),
        F.min_by(visit, place).alias("first"), F.max_by(visit, place).alias("last"))
    earlier = F.lag("last").over(Window.partitionBy("patient_ref").orderBy("month"))
    return months.withColumn("between", changed(earlier, F.col("first.label"))).groupBy("patient_ref").agg(
        F.sum("visits").alias("visits"), F.min_by("first", "month").alias("first"), F.max_by("last", "month").alias("last"),
        F.sum(F.col("changes") + F.col("between")).alias("label_changes"),
    ).select("patient_ref", "visits", F.col("first.screened_at").alias("first_screened_at"),
             F.col("last.screened_at").alias("last_screened_at"), F.col("first.label").alias("first_stroke"),
             F.col("last.label").alias("last_stroke"), "label_changes")


def screening_corrections(spark: SparkSession, folder: str) -> DataFrame:
    """Columns that each resubmission of a record changed; none for a late duplicate.

    Most records are delivered once.  Their rows are set aside by a count of the
    narrow keys before whole rows are compared.
    """
    rows = read_table(spark, folder, "screenings")
    again = rows.groupBy(KEY).agg(F.min("received_at").alias("first"), F.max("received_at").alias("last")).where("first < last")
    versions = rows.join(again, KEY, "left_semi").dropDuplicates([KEY, "received_at"])
    compared = [c for c in rows.columns if c not in (KEY, "received_at")]
    before = F.lag(F.struct("received_at", *compared)).over(Window.partitionBy(KEY).orderBy("received_at"))
    differs = [F.when(~F.col(c).eqNullSafe(F.col("before")[c]), F.lit(c)) for c in compared]
    return versions.withColumn("before", before).where(F.col("before").isNotNull()).select(
        KEY, "received_at", F.col("before.received_at").alias("previous_received_at"),
        F.array_compact(F.array(*differs)).alias("changed"))


# The same results in DuckDB SQL over the raw tables.
SITE_FEED_LATENCY_SQL = """
SELECT site_id, CAST(date_trunc('month', received_at) AS DATE) AS month, count(*) AS deliveries,
       quantile_cont(delay, 0.5) / 3.6e9 AS p50_hours, quantile_cont(delay, 0.9) / 3.6e9 AS p90_hours,
       quantile_cont(delay, 0.99) / 3.6e9 AS p99_hours
FROM (SELECT site_id, received_at, CAST(epoch_us(received_at) - epoch_us(screened_at) AS DOUBLE) AS delay
      FROM (SELECT DISTINCT record_id, site_id, received_at, screened_at FROM screenings))
GROUP BY ALL
"""

PATIENT_REVISIT_HISTORY_SQL = f"""
WITH visits AS (
  SELECT patient_ref, record_id, screened_at, stroke,
         lag(stroke) OVER w AS before, row_number() OVER w AS k
  FROM ({LATEST_SCREENING_VERSIONS_SQL}) WHERE patient_ref IS NOT NULL
  WINDOW w AS (PARTITION BY patient_ref ORDER BY screened_at, record_id)
)
SELECT patient_ref, count(*) AS visits, min(screened_at) AS first_screened_at, max(screened_at) AS last_screened_at,
       arg_min(stroke, k) AS first_stroke, arg_max(stroke, k) AS last_stroke,
       count(*) FILTER (k > 1 AND stroke IS DISTINCT FROM before) AS label_changes
FROM visits GROUP BY patient_ref
"""

SCREENING_CORRECTIONS_SQL = """
WITH pairs AS (
  SELECT record_id, received_at, lag(received_at) OVER (PARTITION BY record_id ORDER BY received_at) AS previous
  FROM (SELECT DISTINCT record_id, received_at FROM screenings)
), rows AS (SELECT DISTINCT * FROM screenings)
SELECT p.record_id, p.received_at, p.previous AS previous_received_at, list_filter([
""" + ",\n".join(
    f"  CASE WHEN a.{c} IS DISTINCT FROM b.{c} THEN '{c}' END" for c in (
        "site_id", "patient_ref", "screened_at", "gender", "age", "hypertension", "heart_disease", "ever_married",
        "work_type", "Residence_type", "avg_glucose_level", "bmi", "smoking_status", "stroke", "notes")) + """
], lambda x: x IS NOT NULL) AS changed
FROM pairs p JOIN rows a ON a.record_id = p.record_id AND a.received_at = p.received_at
JOIN rows b ON b.record_id = p.record_id AND b.received_at = p.previous
"""
