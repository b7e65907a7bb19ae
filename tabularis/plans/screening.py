"""Screening data: current versions, validation, the modelling set and the
nine feature slots every model reads.

The screening schema (gender, ever_married, bmi, work_type, Residence_type,
smoking_status, avg_glucose_level, hypertension, heart_disease and the stroke
label) is declared once here as a :class:`FeatureSpec`; the operators
themselves know nothing about it.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabularis.functions.casts import text_to_int, truncate_to_int
from tabularis.operators.features import (
    CATEGORY,
    PASS,
    TEXT_INT_IMPUTED,
    TRUNCATE,
    FeatureSpec,
    FittedFeatures,
    Slot,
    assemble,
    category_codes,
    fit_features,
)
from tabularis.operators.split import split_assignments
from tabularis.operators.validation import first_failure, is_flag, is_number, is_present
from tabularis.operators.persist import SideOutputs, reused
from tabularis.operators.versions import latest_rows, one_per_key, upsert_versions
from tabularis.sources.delimited import read_csv_infer, write_csv
from tabularis.sources.tables import read_table

KEY = "record_id"
LABEL = "stroke"

# The five category columns, in the order their checks run.
CATEGORY_COLUMNS = ["gender", "ever_married", "work_type", "Residence_type", "smoking_status"]

# The nine slots in model order.
SCREENING_SPEC = FeatureSpec(
    key=KEY,
    label=LABEL,
    slots=(
        Slot("gndr_mod", "gender", CATEGORY),
        Slot("married", "ever_married", CATEGORY),
        Slot("bmi_imputed", "bmi", TEXT_INT_IMPUTED),
        Slot("work_mod", "work_type", CATEGORY),
        Slot("res_mod", "Residence_type", CATEGORY),
        Slot("smoke_mod", "smoking_status", CATEGORY),
        Slot("avg_glucose_level", "avg_glucose_level", TRUNCATE),
        Slot("hypertension", "hypertension", PASS),
        Slot("heart_disease", "heart_disease", PASS),
    ),
)
SLOTS = SCREENING_SPEC.slot_names

# Columns of a screening delivery that the validation and the models read.
# Pruning to these before the version merge keeps wide free-text columns
# (notes) out of both shuffles.
MODEL_COLUMNS = [
    KEY, "site_id", "screened_at", "received_at",
    "gender", "hypertension", "heart_disease", "ever_married", "work_type",
    "Residence_type", "avg_glucose_level", "bmi", "smoking_status", LABEL,
]

# Columns of the modelling set that are exported for other tools.
EXPORTED = [KEY, "gender", "ever_married", "bmi", "work_type", "Residence_type", "smoking_status", "avg_glucose_level",
            "hypertension", "heart_disease", LABEL]

# Training share of the keyed split for each workflow, and the split seed.
LINEAR_TRAIN_SHARE = 20
TREE_REGRESSION_TRAIN_SHARE = 20
TREE_CLASSIFICATION_TRAIN_SHARE = 40
SPLIT_SEED = 1


def screening_checks(with_label: bool = True) -> list:
    """Validity checks in the order their names are reported."""
    checks = [(c, is_present(c)) for c in CATEGORY_COLUMNS]
    checks += [
        ("hypertension", is_flag("hypertension")),
        ("heart_disease", is_flag("heart_disease")),
        ("avg_glucose_level", is_number("avg_glucose_level")),
    ]
    if with_label:
        checks.append((LABEL, is_flag(LABEL)))
    return checks


def current_screenings(spark: SparkSession, folder: str, columns: list[str] | None = None) -> DataFrame:
    """Current version of every screening record, reading only ``columns``.

    Rows equal in ``record_id`` and ``received_at`` are copies, so which
    columns are read never changes which delivery wins.
    """
    return latest_rows(read_table(spark, folder, "screenings", columns), KEY, "received_at")


def latest_screening_versions(spark: SparkSession, folder: str, output_dir: str | None = None,
                              before: str | None = None) -> DataFrame:
    """Current version of every screening record, merged into those of an earlier run.

    The delivery with the latest ``received_at`` wins whole, NULLs included,
    exact repeats collapse, and ``versions`` counts the distinct delivery times.
    Writes the table ``current`` under the output folder (see
    :class:`SideOutputs`); ``before`` names the output folder of the run whose
    table is carried on.  Deliveries that it has seen already change nothing.
    """
    out = SideOutputs(spark, output_dir, "screening-versions")
    return upsert_versions(read_table(spark, folder, "screenings"), KEY, "received_at", out, before)


def with_screening_reason(current: DataFrame, with_label: bool = True) -> DataFrame:
    return current.withColumn("reason", first_failure(screening_checks(with_label)))


def validate_screenings(spark: SparkSession, folder: str, output_dir: str | None = None) -> DataFrame:
    """Valid flag and rejection reason of every current screening record.

    ``reason`` names the first failing column; text values are accepted as
    sent, so case and white-space variants are distinct valid categories.
    Writes the modelling set and the quarantine as
    :func:`write_validated_screenings` does.
    """
    current = write_validated_screenings(spark, folder, output_dir)
    return current.select(KEY, "valid", "reason")


def modelling_set(spark: SparkSession, folder: str) -> DataFrame:
    """The valid current screening records that every model reads, with
    the columns of ``MODEL_COLUMNS``."""
    current = with_screening_reason(current_screenings(spark, folder, MODEL_COLUMNS))
    return current.where(F.col("reason").isNull()).drop("reason")


def quarantined_screenings(spark: SparkSession, folder: str) -> DataFrame:
    """Current records that failed validation, with every column as delivered and the reason.

    The current versions are found by key, time and reason alone; only the rows
    that failed are then fetched with all their columns.
    """
    order = "received_at"
    judged = with_screening_reason(read_table(spark, folder, "screenings", MODEL_COLUMNS)).select(KEY, order, "reason")
    failed = latest_rows(judged, KEY, order).where(F.col("reason").isNotNull()).hint("shuffle_hash").alias("failed")
    rows = with_screening_reason(read_table(spark, folder, "screenings")).where(F.col("reason").isNotNull())
    same = [F.col(f"rows.{c}").eqNullSafe(F.col(f"failed.{c}")) for c in (KEY, order, "reason")]
    return one_per_key(rows.alias("rows").join(failed, same, "left_semi"), KEY)


def write_validated_screenings(spark: SparkSession, folder: str, output_dir: str | None = None) -> DataFrame:
    """Write the modelling set and the quarantine in one pass; returns the written table.

    The table ``screenings`` under the output folder (see :class:`SideOutputs`)
    is partitioned by ``valid``, true for the modelling set, so the current
    versions are computed once and readers of either set prune the other away.
    """
    out = SideOutputs(spark, output_dir, "validated-screenings")
    current = current_screenings(spark, folder)
    judged = with_screening_reason(current).withColumn("valid", F.col("reason").isNull())
    return out.write(judged, "screenings", partition_by="valid").select(*current.columns, "valid", "reason")


@dataclass
class Prepared:
    """The modelling set, its fitted preparation and the prepared rows."""

    rows: DataFrame
    fitted: FittedFeatures
    prepared: DataFrame

    def points(self) -> DataFrame:
        """``record_id``, the slots, ``stroke`` and ``features`` as an array."""
        return self.prepared.select("*", assemble(self.prepared, SLOTS))


def prepare(spark: SparkSession, folder: str) -> Prepared:
    """Fit the preparation on the modelling set and apply it.

    The modelling set is kept while the dictionaries and fills are learned,
    so the version merge runs once for the fit; the returned tables are
    lazy and recompute it when read.
    """
    rows = modelling_set(spark, folder)
    with reused(rows) as kept:
        fitted = fit_features(kept, SCREENING_SPEC)
    return Prepared(rows, fitted, fitted.transform(rows))


def cast_text_int(spark: SparkSession, folder: str) -> DataFrame:
    """Integer part of the text bmi, NULL when it is not a finite number."""
    rows = modelling_set(spark, folder)
    return rows.select(KEY, "bmi", text_to_int("bmi").alias("bmi_int"))


def cast_numeric_int(spark: SparkSession, folder: str) -> DataFrame:
    """Integer part of the glucose measure, truncated toward zero."""
    rows = modelling_set(spark, folder)
    return rows.select(KEY, "avg_glucose_level", truncate_to_int("avg_glucose_level").alias("glucose_int"))


def impute_mean(spark: SparkSession, folder: str) -> DataFrame:
    """bmi as an integer with gaps filled by the truncated mean."""
    p = prepare(spark, folder)
    fill = p.fitted.fills["bmi_imputed"]
    return p.rows.select(
        KEY,
        text_to_int("bmi").alias("bmi_int"),
        F.coalesce(text_to_int("bmi"), F.lit(fill)).alias("bmi_imputed"),
    )


def index_categories(spark: SparkSession, folder: str) -> DataFrame:
    """Frequency code of every value of the five category columns."""
    return category_codes(modelling_set(spark, folder), CATEGORY_COLUMNS).select(
        "column_name", "value", "rows", "code"
    )


def prepare_stroke_features(spark: SparkSession, folder: str, output_dir: str | None = None) -> DataFrame:
    """The nine slots and the label of every modelling-set row.

    Writes them as table ``features`` (see :class:`SideOutputs`) and returns it.
    """
    return SideOutputs(spark, output_dir, "prepared-features").write(prepare(spark, folder).prepared, "features")


def reload_csv_export(spark: SparkSession, folder: str, output_dir: str | None = None) -> DataFrame:
    """The modelling set written as header CSV files (folder ``csv``, see :class:`SideOutputs`) and read back by path."""
    rows = modelling_set(spark, folder).select(*EXPORTED)
    path = f"{SideOutputs(spark, output_dir, 'csv-export').folder}/csv"
    with reused(rows) as kept:
        marker = write_csv(kept, path)
    return read_csv_infer(spark, path, marker, declared=rows.schema)


def assemble_features(spark: SparkSession, folder: str) -> DataFrame:
    """The nine slots packed into one ``array<double>`` per row."""
    prepared = prepare(spark, folder).prepared
    return prepared.select(KEY, assemble(prepared, SLOTS), LABEL)


def train_test_split(spark: SparkSession, folder: str) -> DataFrame:
    """Keyed train/test assignment at the 20% and 40% train shares."""
    rows = modelling_set(spark, folder)
    return split_assignments(
        rows, KEY, [LINEAR_TRAIN_SHARE, TREE_CLASSIFICATION_TRAIN_SHARE], SPLIT_SEED
    )


# DuckDB SQL stating the results of the queries above over the raw tables,
# used by the tests as an independent statement of each result.

_CURRENT_CTE = """current AS (
  SELECT d.*, CAST(v.versions AS INTEGER) AS versions
  FROM (SELECT DISTINCT * FROM screenings) d
  JOIN (SELECT record_id, count(DISTINCT received_at) AS versions, max(received_at) AS latest
        FROM screenings GROUP BY record_id) v
    ON d.record_id = v.record_id AND d.received_at = v.latest
)"""

REASON_SQL = """CASE WHEN gender IS NULL THEN 'gender'
       WHEN ever_married IS NULL THEN 'ever_married'
       WHEN work_type IS NULL THEN 'work_type'
       WHEN Residence_type IS NULL THEN 'Residence_type'
       WHEN smoking_status IS NULL THEN 'smoking_status'
       WHEN hypertension IS NULL OR hypertension NOT IN (0, 1) THEN 'hypertension'
       WHEN heart_disease IS NULL OR heart_disease NOT IN (0, 1) THEN 'heart_disease'
       WHEN avg_glucose_level IS NULL OR isnan(avg_glucose_level) THEN 'avg_glucose_level'
       WHEN stroke IS NULL OR stroke NOT IN (0, 1) THEN 'stroke'
  END"""

_MODELLING_CTE = (
    _CURRENT_CTE
    + """,
reasoned AS (SELECT *, """ + REASON_SQL + """ AS reason FROM current),
ms AS (SELECT * EXCLUDE (reason) FROM reasoned WHERE reason IS NULL)"""
)

_BMI_DOUBLE = (
    r"""CASE WHEN regexp_full_match(bmi, '\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*')"""
    r""" THEN TRY_CAST(regexp_replace(bmi, '^\s+|\s+$', '', 'g') AS DOUBLE) END"""
)
BMI_INT_SQL = (
    "CASE WHEN trunc(" + _BMI_DOUBLE + ") BETWEEN -2147483648 AND 2147483647"
    " THEN CAST(trunc(" + _BMI_DOUBLE + ") AS INTEGER) END"
)

# The nine slots of a table ``ms`` of valid rows.
FEATURES_CTE = (
    """cats AS (
  SELECT 'gender' AS column_name, gender AS value FROM ms
  UNION ALL SELECT 'ever_married', ever_married FROM ms
  UNION ALL SELECT 'work_type', work_type FROM ms
  UNION ALL SELECT 'Residence_type', Residence_type FROM ms
  UNION ALL SELECT 'smoking_status', smoking_status FROM ms
),
codes AS (
  SELECT column_name, value, rows,
         CAST(row_number() OVER (PARTITION BY column_name ORDER BY rows DESC, value) - 1 AS INTEGER) AS code
  FROM (SELECT column_name, value, count(*) AS rows FROM cats GROUP BY column_name, value) t
),
bmi AS (SELECT record_id, """ + BMI_INT_SQL + """ AS bmi_int FROM ms),
fill AS (SELECT CAST(trunc(avg(bmi_int)) AS INTEGER) AS fill FROM bmi),
prepared AS (
  SELECT m.record_id,
         g.code AS gndr_mod, e.code AS married,
         COALESCE(b.bmi_int, (SELECT fill FROM fill)) AS bmi_imputed,
         w.code AS work_mod, r.code AS res_mod, s.code AS smoke_mod,
         CAST(trunc(m.avg_glucose_level) AS INTEGER) AS avg_glucose_level,
         m.hypertension, m.heart_disease, m.stroke
  FROM ms m
  JOIN bmi b ON b.record_id = m.record_id
  JOIN codes g ON g.column_name = 'gender' AND g.value = m.gender
  JOIN codes e ON e.column_name = 'ever_married' AND e.value = m.ever_married
  JOIN codes w ON w.column_name = 'work_type' AND w.value = m.work_type
  JOIN codes r ON r.column_name = 'Residence_type' AND r.value = m.Residence_type
  JOIN codes s ON s.column_name = 'smoking_status' AND s.value = m.smoking_status
)"""
)

PREPARED_CTE = _MODELLING_CTE + ",\n" + FEATURES_CTE

LATEST_SCREENING_VERSIONS_SQL = "WITH " + _CURRENT_CTE + "\nSELECT * FROM current"

VALIDATE_SCREENINGS_SQL = (
    "WITH " + _CURRENT_CTE + ",\nreasoned AS (SELECT record_id, " + REASON_SQL + " AS reason FROM current)\n"
    "SELECT record_id, reason IS NULL AS valid, reason FROM reasoned"
)

CAST_TEXT_INT_SQL = "WITH " + _MODELLING_CTE + "\nSELECT record_id, bmi, " + BMI_INT_SQL + " AS bmi_int FROM ms"

CAST_NUMERIC_INT_SQL = (
    "WITH " + _MODELLING_CTE + "\n"
    "SELECT record_id, avg_glucose_level, CAST(trunc(avg_glucose_level) AS INTEGER) AS glucose_int FROM ms"
)

IMPUTE_MEAN_SQL = (
    "WITH " + PREPARED_CTE + "\n"
    "SELECT record_id, bmi_int, COALESCE(bmi_int, (SELECT fill FROM fill)) AS bmi_imputed FROM bmi"
)

INDEX_CATEGORIES_SQL = "WITH " + PREPARED_CTE + "\nSELECT column_name, value, rows, code FROM codes"

PREPARE_STROKE_FEATURES_SQL = "WITH " + PREPARED_CTE + "\nSELECT * FROM prepared"

ASSEMBLE_FEATURES_SQL = (
    "WITH " + PREPARED_CTE + "\n"
    "SELECT record_id, [CAST(gndr_mod AS DOUBLE), CAST(married AS DOUBLE), CAST(bmi_imputed AS DOUBLE),"
    " CAST(work_mod AS DOUBLE), CAST(res_mod AS DOUBLE), CAST(smoke_mod AS DOUBLE),"
    " CAST(avg_glucose_level AS DOUBLE), CAST(hypertension AS DOUBLE), CAST(heart_disease AS DOUBLE)]"
    " AS features, stroke FROM prepared"
)

TRAIN_TEST_SPLIT_SQL = (
    "WITH " + _MODELLING_CTE + ",\n"
    "b AS (SELECT record_id, CAST(CAST('0x' || substr(md5('1:' || CAST(record_id AS VARCHAR)), 1, 8) AS BIGINT) % 100 AS INTEGER) AS bucket FROM ms),\n"
    "shares AS (SELECT * FROM (VALUES (20), (40)) t(train_share))\n"
    "SELECT record_id, CAST(train_share AS INTEGER) AS train_share, bucket,"
    " CASE WHEN bucket < train_share THEN 'train' ELSE 'test' END AS part FROM b, shares"
)

RELOAD_CSV_EXPORT_SQL = "WITH " + _MODELLING_CTE + "\nSELECT " + ", ".join(EXPORTED) + " FROM ms"

MODELLING_SET_SQL = "WITH " + _MODELLING_CTE + "\nSELECT * FROM ms"
