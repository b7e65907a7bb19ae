"""Comparison of the pending records with the rows that the models were fitted on."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabularis.functions.casts import text_to_int, truncate_to_int
from tabularis.operators.versions import one_per_key
from tabularis.plans.screening import BMI_INT_SQL, KEY, MODELLING_SET_SQL, modelling_set
from tabularis.sources.tables import read_table

#: Model inputs, and how the measured ones become integers.
INPUTS = {"gender": None, "ever_married": None, "bmi": text_to_int, "work_type": None, "Residence_type": None,
          "smoking_status": None, "avg_glucose_level": truncate_to_int, "hypertension": None, "heart_disease": None}
MEASURED = [c for c, cast in INPUTS.items() if cast]


def _value_counts(rows: DataFrame, count_col: str) -> DataFrame:
    """``column_name``, ``value`` (null for missing) and its number of rows."""
    values = [F.struct(F.lit(c).alias("column_name"), (cast(c) if cast else F.col(c)).cast("string").alias("value"))
              for c, cast in INPUTS.items()]
    return rows.select(F.explode(F.array(*values)).alias("v")).groupBy("v.column_name", "v.value").agg(
        F.count("*").alias(count_col))


def feature_drift_report(spark: SparkSession, folder: str) -> DataFrame:
    """Missing shares, distance of the distributions and unseen values of each model input.

    Both tables are reduced to counts of distinct values, and the distances are
    taken from those.
    """
    pending = one_per_key(read_table(spark, folder, "pending_screenings", [KEY, *INPUTS]), KEY)
    sides = _value_counts(modelling_set(spark, folder), "fitted").unionByName(
        _value_counts(pending, "pending"), allowMissingColumns=True)
    counts = sides.groupBy("column_name", "value").agg(
        *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("fitted", "pending")])
    there, column = F.col("value").isNotNull(), Window.partitionBy("column_name")
    share = {c: F.try_divide(F.when(there, F.col(c)), F.sum(F.when(there, F.col(c))).over(column)) for c in ("fitted", "pending")}
    measured = F.col("column_name").isin(MEASURED)
    ascending = column.orderBy(F.when(measured, F.col("value").try_cast("int")).asc_nulls_first(), "value")
    gaps = counts.withColumn("gap", share["fitted"] - share["pending"]).withColumn("total_gap", F.sum("gap").over(ascending))
    missing = {c: F.try_divide(F.coalesce(F.sum(F.when(~there, F.col(c))), F.lit(0)), F.sum(c)) for c in ("fitted", "pending")}
    return gaps.groupBy("column_name").agg(
        missing["fitted"].alias("model_missing"), missing["pending"].alias("pending_missing"),
        F.when(F.first(measured), F.max(F.abs("total_gap"))).otherwise(F.sum(F.abs("gap")) / 2).alias("distance"),
        F.coalesce(F.sum(F.when(there & (F.col("fitted") == 0), F.col("pending"))), F.lit(0)).alias("unseen"))


def _inputs_sql(rows: str, side: str) -> str:
    text = {"bmi": BMI_INT_SQL, "avg_glucose_level": "CAST(trunc(avg_glucose_level) AS INTEGER)"}
    return " UNION ALL ".join(f"SELECT '{side}' AS side, '{c}' AS column_name, CAST({text.get(c, c)} AS VARCHAR) AS value,"
                              f" {f'CAST({text[c]} AS DOUBLE)' if c in text else 'NULL'} AS number FROM {rows}" for c in INPUTS)


# The same report in DuckDB SQL over the raw tables.
FEATURE_DRIFT_REPORT_SQL = f"""
WITH ms AS ({MODELLING_SET_SQL}),
pending AS (SELECT DISTINCT * FROM pending_screenings),
every AS ({_inputs_sql("ms", "fitted")} UNION ALL {_inputs_sql("pending", "pending")}),
totals AS (
  SELECT column_name, count(*) FILTER (side = 'fitted') AS fitted, count(*) FILTER (side = 'pending') AS pending,
         count(value) FILTER (side = 'fitted') AS fitted_there, count(value) FILTER (side = 'pending') AS pending_there
  FROM every GROUP BY column_name
), counts AS (
  SELECT column_name, value, any_value(number) AS number, count(*) FILTER (side = 'fitted') AS fitted,
         count(*) FILTER (side = 'pending') AS pending
  FROM every WHERE value IS NOT NULL GROUP BY column_name, value
), gaps AS (
  SELECT c.column_name, number, c.fitted, c.pending, c.fitted / t.fitted_there - c.pending / t.pending_there AS gap,
         sum(c.fitted / t.fitted_there - c.pending / t.pending_there) OVER (PARTITION BY c.column_name ORDER BY number) AS below
  FROM counts c JOIN totals t ON t.column_name = c.column_name
)
SELECT t.column_name, 1 - fitted_there / t.fitted AS model_missing, 1 - pending_there / t.pending AS pending_missing,
       g.distance, g.unseen
FROM totals t JOIN (
  SELECT column_name, CASE WHEN any_value(number) IS NULL THEN sum(abs(gap)) / 2 ELSE max(abs(below)) END AS distance,
         CAST(coalesce(sum(pending) FILTER (fitted = 0), 0) AS BIGINT) AS unseen
  FROM gaps GROUP BY column_name
) g ON g.column_name = t.column_name
"""
