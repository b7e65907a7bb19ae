"""Patients over time: strokes after a first visit, bmi from earlier visits, distinct patients per period."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabularis.functions.casts import text_to_int
from tabularis.operators.features import truncated_mean
from tabularis.operators.persist import SideOutputs, written
from tabularis.operators.survival import event_free_share
from tabularis.plans.screening import (
    BMI_INT_SQL, KEY, LABEL, LATEST_SCREENING_VERSIONS_SQL, MODEL_COLUMNS, REASON_SQL, current_screenings, with_screening_reason,
)

DAY_MICROS = 86_400_000_000
PERIODS = ("month", "quarter", "year")
#: Base-2 logarithm of a sketch's registers: a standard error of about 1.1 percent.
SKETCH_SIZE = 13


def stroke_free_survival(spark: SparkSession, folder: str) -> DataFrame:
    """Share of returning patients still free of stroke, by full days since their first screening.

    Patients count from their first screening to the first one with a stroke, or
    else to the last one.  Those with a stroke at the start or without a later
    screening say nothing about time and are left out.
    """
    visits = current_screenings(spark, folder, [KEY, "patient_ref", "screened_at", "received_at", LABEL]).where(
        F.col("patient_ref").isNotNull() & F.col(LABEL).isin(0, 1))
    micros = F.unix_micros(F.col("screened_at").cast("timestamp"))
    patients = visits.groupBy("patient_ref").agg(
        F.min(micros).alias("first"), F.max(micros).alias("last"), F.min(F.when(F.col(LABEL) == 1, micros)).alias("stroke_at"))
    followed = patients.where("last > first AND (stroke_at IS NULL OR stroke_at > first)").select(
        F.floor((F.coalesce("stroke_at", "last") - F.col("first")) / DAY_MICROS).cast("int").alias("day"),
        F.col("stroke_at").isNotNull().alias("stroke"))
    return event_free_share(followed, "day", "stroke").withColumnsRenamed({"events": "strokes", "event_free": "stroke_free"})


def fill_bmi_from_history(spark: SparkSession, folder: str) -> DataFrame:
    """bmi as an integer, gaps filled from the patient's last earlier measurement, else with the mean.

    ``source_record_id`` names the screening that filled a gap.  Current records
    that fail validation may supply values but are not listed.
    """
    current = with_screening_reason(current_screenings(spark, folder, [*MODEL_COLUMNS, "patient_ref"]))
    rows = written(current.select(KEY, "patient_ref", "screened_at", text_to_int("bmi").alias("bmi_int"),
                                  F.col("reason").isNull().alias("valid")), "measurements")
    valid = rows.where("valid")
    return valid.join(_last_measured(rows), KEY, "left").select(
        KEY, "bmi_int", F.coalesce("bmi_int", "source.bmi_int", F.lit(truncated_mean(valid, "bmi_int"))).alias("bmi_filled"),
        F.col(f"source.{KEY}").alias("source_record_id"))


def _last_measured(rows: DataFrame) -> DataFrame:
    """``record_id, source`` of each row without a bmi whose patient had one measured before.

    The search runs within the patient's month first and then over the months,
    so a reference that very many rows share is spread over many tasks.
    """
    known = rows.where("patient_ref IS NOT NULL").withColumn("month", F.trunc("screened_at", "month")).withColumn(
        "measured", F.when(F.col("bmi_int").isNotNull(), F.struct("screened_at", KEY, "bmi_int")))
    moment = F.unix_micros(F.col("screened_at").cast("timestamp"))
    before = Window.partitionBy("patient_ref", "month").orderBy(moment).rangeBetween(Window.unboundedPreceding, -1)
    gaps = known.withColumn("within", F.max("measured").over(before)).where("bmi_int IS NULL")
    earlier = Window.partitionBy("patient_ref").orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    months = known.groupBy("patient_ref", "month").agg(F.max("measured").alias("last")).select(
        "patient_ref", "month", F.max("last").over(earlier).alias("earlier"))
    return gaps.join(months, ["patient_ref", "month"]).select(
        KEY, F.coalesce("within", "earlier").alias("source")).where("source IS NOT NULL")


def patients_by_period(spark: SparkSession, folder: str, output_dir: str | None = None) -> DataFrame:
    """Estimated number of distinct patients per site for every month, quarter and year.

    Writes table ``sketches`` (see :class:`SideOutputs`), one small summary per
    site and month.  All periods are answered from it by :func:`distinct_patients`.
    """
    out = SideOutputs(spark, output_dir, "patient-sketches")
    visits = current_screenings(spark, folder, [KEY, "site_id", "patient_ref", "screened_at", "received_at"])
    sketches = visits.where("patient_ref IS NOT NULL").groupBy(
        "site_id", F.trunc("screened_at", "month").alias("month")).agg(
        F.hll_sketch_agg("patient_ref", SKETCH_SIZE).alias("sketch"))
    return distinct_patients(out.write(sketches, "sketches"))


def distinct_patients(sketches: DataFrame) -> DataFrame:
    """``site_id, period, start, patients`` from stored monthly sketches; a patient counts once in each period."""
    each = F.explode(F.array(*[F.struct(F.lit(p).alias("period"), F.trunc("month", p).alias("start")) for p in PERIODS]))
    return sketches.select("site_id", "sketch", each.alias("p")).groupBy("site_id", "p.period", "p.start").agg(
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("patients"))


# The same results in DuckDB SQL over the raw tables; distinct patients are exact there.
STROKE_FREE_SURVIVAL_SQL = f"""
WITH visits AS (
  SELECT patient_ref, epoch_us(screened_at) AS t, stroke FROM ({LATEST_SCREENING_VERSIONS_SQL})
  WHERE patient_ref IS NOT NULL AND stroke IN (0, 1)
), patients AS (
  SELECT min(t) AS first, max(t) AS last, min(t) FILTER (stroke = 1) AS stroke_at FROM visits GROUP BY patient_ref
), days AS (
  SELECT (coalesce(stroke_at, last) - first) // {DAY_MICROS} AS day, stroke_at IS NOT NULL AS event
  FROM patients WHERE last > first AND (stroke_at IS NULL OR stroke_at > first)
), risk AS (
  SELECT d.day, (SELECT count(*) FROM days x WHERE x.day >= d.day) AS at_risk, count(*) AS strokes
  FROM days d WHERE event GROUP BY d.day
)
SELECT CAST(day AS INTEGER) AS day, at_risk, strokes, product(1 - strokes / at_risk) OVER (ORDER BY day) AS stroke_free FROM risk
"""

FILL_BMI_FROM_HISTORY_SQL = f"""
WITH current AS (SELECT *, {BMI_INT_SQL} AS bmi_int, ({REASON_SQL}) IS NULL AS valid FROM ({LATEST_SCREENING_VERSIONS_SQL})),
sources AS (
  SELECT g.record_id, arg_max({{'id': m.record_id, 'bmi': m.bmi_int}}, (m.screened_at, m.record_id)) AS source
  FROM current g JOIN current m ON m.patient_ref = g.patient_ref AND m.screened_at < g.screened_at
  WHERE g.bmi_int IS NULL AND m.bmi_int IS NOT NULL GROUP BY g.record_id
)
SELECT record_id, bmi_int,
       coalesce(bmi_int, source.bmi, (SELECT CAST(trunc(avg(bmi_int)) AS INTEGER) FROM current WHERE valid)) AS bmi_filled,
       source.id AS source_record_id
FROM current LEFT JOIN sources USING (record_id) WHERE valid
"""

PATIENTS_BY_PERIOD_SQL = f"""
WITH visits AS (SELECT site_id, patient_ref, screened_at FROM ({LATEST_SCREENING_VERSIONS_SQL}) WHERE patient_ref IS NOT NULL)
""" + " UNION ALL ".join(
    f"SELECT site_id, '{p}' AS period, CAST(date_trunc('{p}', screened_at) AS DATE) AS start,"
    " count(DISTINCT patient_ref) AS patients FROM visits GROUP BY ALL" for p in PERIODS)
