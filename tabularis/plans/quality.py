"""Feed monitoring: deliveries and data problems per site."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabularis.functions.casts import is_decimal_text
from tabularis.operators.persist import enough_partitions, written
from tabularis.plans.screening import CATEGORY_COLUMNS, KEY, LABEL, MODELLING_SET_SQL, modelling_set
from tabularis.sources.tables import read_table

LATE_AFTER_HOURS = 24


def screening_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """One row per site_id (NULL forms its own row) over all deliveries.

    ``known_site, rows, records, repeats, resubmitted, late, bmi_gap,
    null_category``.  Counted in three aggregations that each collapse rows
    before the next shuffle: per delivery, per record, per site, so a site
    (or a record) holding a large share of rows never overloads one task.
    The shuffles get more partitions as the table grows, so a task's counts
    take the same memory at any size.  The report is a written table.
    """
    raw = read_table(
        spark, folder, "screenings",
        [KEY, "site_id", "screened_at", "received_at", "bmi", *CATEGORY_COLUMNS],
    )
    late = (F.col("received_at") > F.col("screened_at") + F.expr(f"INTERVAL {LATE_AFTER_HOURS} HOURS"))
    gap = F.col("bmi").isNull() | ~is_decimal_text("bmi")
    null_cat = F.lit(False)
    for c in CATEGORY_COLUMNS:
        null_cat = null_cat | F.col(c).isNull()
    flags = raw.select(
        "site_id", KEY, "received_at",
        late.cast("bigint").alias("late"), gap.cast("bigint").alias("gap"), null_cat.cast("bigint").alias("nc"),
    )
    per_delivery = flags.groupBy("site_id", KEY, "received_at").agg(
        F.count("*").alias("rows"), F.sum("late").alias("late"), F.sum("gap").alias("gap"), F.sum("nc").alias("nc")
    )
    per_record = per_delivery.groupBy("site_id", KEY).agg(
        F.sum("rows").alias("rows"), F.count("*").alias("deliveries"),
        F.sum("late").alias("late"), F.sum("gap").alias("gap"), F.sum("nc").alias("nc"),
    )
    per_site = per_record.groupBy("site_id").agg(
        F.sum("rows").cast("bigint").alias("rows"),
        F.count("*").cast("bigint").alias("records"),
        (F.sum("rows") - F.sum("deliveries")).cast("bigint").alias("repeats"),
        F.sum((F.col("deliveries") > 1).cast("bigint")).alias("resubmitted"),
        F.sum("late").cast("bigint").alias("late"),
        F.sum("gap").cast("bigint").alias("bmi_gap"),
        F.sum("nc").cast("bigint").alias("null_category"),
    )
    sites = read_table(spark, folder, "sites", ["site_id"]).distinct().withColumn("_known", F.lit(True))
    joined = per_site.join(sites, "site_id", "left")
    report = joined.select(
        "site_id",
        F.coalesce(F.col("_known"), F.lit(False)).alias("known_site"),
        "rows", "records", "repeats", "resubmitted", "late", "bmi_gap", "null_category",
    )
    with enough_partitions(raw):
        return written(report, "quality-report")


def stroke_rate_by_region(spark: SparkSession, folder: str) -> DataFrame:
    """Stroke prevalence of the modelling set per region and site kind.

    ``region, kind, records, strokes, stroke_rate, hypertension_rate,
    mean_glucose``.  Records whose site is NULL or not in ``sites`` form the
    group with NULL region and kind.  The modelling set is first reduced to
    one row per site with a partial aggregate, so the join with the sites
    table (which Spark broadcasts if it is small) sees a few rows
    per site, however many screenings a site holds.
    """
    per_site = modelling_set(spark, folder).groupBy("site_id").agg(
        F.count("*").alias("records"),
        F.sum(LABEL).alias("strokes"),
        F.sum("hypertension").alias("hyper"),
        F.sum("avg_glucose_level").alias("glucose"),
    )
    sites = read_table(spark, folder, "sites", ["site_id", "region", "kind"])
    joined = per_site.join(sites, "site_id", "left")
    return joined.groupBy("region", "kind").agg(
        F.sum("records").cast("bigint").alias("records"),
        F.sum("strokes").cast("bigint").alias("strokes"),
        (F.sum("strokes") / F.sum("records")).alias("stroke_rate"),
        (F.sum("hyper") / F.sum("records")).alias("hypertension_rate"),
        (F.sum("glucose") / F.sum("records")).alias("mean_glucose"),
    )


# DuckDB SQL stating the report over the raw tables, for the tests.
SCREENING_QUALITY_REPORT_SQL = r"""
WITH flags AS (
  SELECT site_id, record_id, received_at,
         CAST(received_at > screened_at + INTERVAL 24 HOURS AS BIGINT) AS late,
         CAST(bmi IS NULL OR NOT regexp_full_match(bmi, '\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*') AS BIGINT) AS gap,
         CAST(gender IS NULL OR ever_married IS NULL OR work_type IS NULL OR Residence_type IS NULL
              OR smoking_status IS NULL AS BIGINT) AS nc
  FROM screenings
),
per_record AS (
  SELECT site_id, record_id, count(*) AS rows, count(DISTINCT received_at) AS deliveries,
         sum(late) AS late, sum(gap) AS gap, sum(nc) AS nc
  FROM flags GROUP BY site_id, record_id
)
SELECT p.site_id,
       p.site_id IN (SELECT site_id FROM sites WHERE site_id IS NOT NULL) AND p.site_id IS NOT NULL AS known_site,
       CAST(sum(rows) AS BIGINT) AS rows,
       CAST(count(*) AS BIGINT) AS records,
       CAST(sum(rows) - sum(deliveries) AS BIGINT) AS repeats,
       CAST(sum(CASE WHEN deliveries > 1 THEN 1 ELSE 0 END) AS BIGINT) AS resubmitted,
       CAST(sum(late) AS BIGINT) AS late,
       CAST(sum(gap) AS BIGINT) AS bmi_gap,
       CAST(sum(nc) AS BIGINT) AS null_category
FROM per_record p
GROUP BY p.site_id
"""


# DuckDB SQL stating the regional stroke rates, for the tests.
STROKE_RATE_BY_REGION_SQL = (
    "WITH ms AS (" + MODELLING_SET_SQL + ")\n"
    """SELECT s.region, s.kind,
       CAST(count(*) AS BIGINT) AS records,
       CAST(sum(m.stroke) AS BIGINT) AS strokes,
       sum(m.stroke) / count(*) AS stroke_rate,
       sum(m.hypertension) / count(*) AS hypertension_rate,
       sum(m.avg_glucose_level) / count(*) AS mean_glucose
FROM ms m LEFT JOIN sites s ON s.site_id = m.site_id
GROUP BY s.region, s.kind
"""
)
