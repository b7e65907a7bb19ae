"""Feature preparation on small hand-made rows (all values invented for the
tests)."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tabularis.functions.casts import text_to_int, truncate_to_int
from tabularis.functions.hashing import keyed_bucket
from tabularis.operators.features import category_codes, fit_features, truncated_mean
from tabularis.operators.split import split_assignments
from tabularis.operators.trees import fit_slot_indexer, slot_categories
from tabularis.operators.features import with_vector, assemble
from tabularis.plans.screening import SCREENING_SPEC, SLOTS

EIGHT_ROWS = [
    (1, "F", "Yes", "30.9", "w1", "Urban", "s1", 200.7, 0, 1, 1),
    (2, "M", "Yes", "N/A", "w1", "Rural", "s2", 99.99, 0, 0, 0),
    (3, "F", "No", "22.5", "w2", "Urban", "s1", 80.5, 0, 0, 0),
    (4, "F", "Yes", "27", "w3", "Rural", "s3", 150.2, 1, 0, 1),
    (5, "M", "No", "18.4", "w1", "Urban", "s1", 70.0, 0, 0, 0),
    (6, "F", "Yes", "", "w4", "Rural", "s4", 110.9, 0, 0, 0),
    (7, "X", "Yes", "35.1", "w5", "Urban", "s2", 90.1, 1, 1, 0),
    (8, "M", "No", "29.8", "w2", "Rural", "s1", 60.6, 0, 0, 0),
]
EIGHT_SCHEMA = (
    "record_id bigint, gender string, ever_married string, bmi string, work_type string, "
    "Residence_type string, smoking_status string, avg_glucose_level double, hypertension int, "
    "heart_disease int, stroke int"
)
EXPECTED_SLOTS = [
    [0, 0, 30, 0, 1, 0, 200, 0, 1],
    [1, 0, 26, 0, 0, 1, 99, 0, 0],
    [0, 1, 22, 1, 1, 0, 80, 0, 0],
    [0, 0, 27, 2, 0, 2, 150, 1, 0],
    [1, 1, 18, 0, 1, 0, 70, 0, 0],
    [0, 0, 26, 3, 0, 3, 110, 0, 0],
    [2, 0, 35, 4, 1, 1, 90, 1, 1],
    [1, 1, 29, 1, 0, 0, 60, 0, 0],
]


@pytest.fixture
def eight(spark):
    return spark.createDataFrame(EIGHT_ROWS, EIGHT_SCHEMA)


def test_text_to_int_examples(spark):
    texts = ["36.6", "-2.7", " 7 ", "1e2", "28", "29.99", "N/A", "", "NaN", "3000000000", "28,1", "Infinity", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(text_to_int("t")).collect()]
    assert got == [36, -2, 7, 100, 28, 29, None, None, None, None, None, None, None]


def test_truncate_to_int_never_rounds(spark):
    df = spark.createDataFrame([(99.99,), (200.7,), (-2.7,), (float("nan"),), (5e9,)], "v double")
    assert [r[0] for r in df.select(truncate_to_int("v")).collect()] == [99, 200, -2, None, None]


def test_category_codes_frequency_then_code_points(spark):
    df = spark.createDataFrame([(v,) for v in "b b a a c c c d".split()], "v string")
    codes = {r["value"]: r["code"] for r in category_codes(df, ["v"]).collect()}
    assert codes == {"c": 0, "a": 1, "b": 2, "d": 3}


def test_category_codes_are_case_and_space_sensitive(spark):
    df = spark.createDataFrame([("Female",), ("Female",), ("female",), (" Female",)], "v string")
    codes = {r["value"]: r["code"] for r in category_codes(df, ["v"]).collect()}
    assert codes == {"Female": 0, " Female": 1, "female": 2}


def test_truncated_mean_of_truncated_integers(spark):
    df = spark.createDataFrame([(1,), (2,), (2,), (None,)], "v int")
    assert truncated_mean(df, "v") == 1


def test_truncated_mean_fails_without_values(spark):
    df = spark.createDataFrame([(None,), (None,)], "v int")
    with pytest.raises(ValueError):
        truncated_mean(df, "v")


def test_eight_rows_give_expected_slots(eight):
    fitted = fit_features(eight, SCREENING_SPEC)
    assert fitted.fills["bmi_imputed"] == 26
    rows = fitted.transform(eight).orderBy("record_id").collect()
    assert [[r[s] for s in SLOTS] for r in rows] == EXPECTED_SLOTS
    assert [r["stroke"] for r in rows] == [1, 0, 0, 1, 0, 0, 0, 0]


def test_preparation_is_partition_independent(eight):
    fitted = fit_features(eight.repartition(4), SCREENING_SPEC)
    rows = fitted.transform(eight.repartition(3)).orderBy("record_id").collect()
    assert [[r[s] for s in SLOTS] for r in rows] == EXPECTED_SLOTS


def test_unseen_category_raises_by_default(spark, eight):
    fitted = fit_features(eight, SCREENING_SPEC)
    other = spark.createDataFrame(
        [(9, "Z", "Yes", "30", "w1", "Urban", "s1", 100.0, 0, 0, 0)], EIGHT_SCHEMA
    )
    with pytest.raises(Exception):
        fitted.transform(other).collect()
    kept = fitted.transform(other, handle_invalid="keep").first()
    assert kept["gndr_mod"] is None and kept["married"] == 0


def test_slot_indexer_marks_small_slots(eight):
    fitted = fit_features(eight, SCREENING_SPEC)
    prepared = fitted.transform(eight)
    pts = with_vector(prepared.select("*", assemble(prepared, SLOTS)))
    table = slot_categories(eight.sparkSession, fit_slot_indexer(pts, "features_vec", max_categories=4))
    categorical = sorted({r["slot"] for r in table.collect() if r["categorical"]})
    assert categorical == [0, 1, 4, 5, 7, 8]


def test_slot_indexer_codes_zero_first(spark):
    df = spark.createDataFrame([([-1.0],), ([0.0],), ([5.0],), ([0.0],)], "a array<double>")
    pts = with_vector(df, "a")
    table = slot_categories(spark, fit_slot_indexer(pts, "features_vec", max_categories=4))
    assert {r["value"]: r["code"] for r in table.collect()} == {0.0: 0, -1.0: 1, 5.0: 2}


def test_keyed_split_is_repeatable_and_nested(spark):
    df = spark.range(0, 5000).withColumnRenamed("id", "record_id")
    a = split_assignments(df, "record_id", [20, 40]).collect()
    b = split_assignments(df.repartition(7), "record_id", [20, 40]).collect()
    assert sorted(a) == sorted(b)
    parts = {}
    for r in a:
        parts.setdefault(r["train_share"], {})[r["record_id"]] = r["part"]
    assert len(parts[20]) == len(parts[40]) == 5000
    assert all(parts[40][k] == "train" for k, p in parts[20].items() if p == "train")
    share = sum(p == "train" for p in parts[20].values()) / 5000
    assert 0.17 < share < 0.23


def test_keyed_bucket_reads_md5_prefix(spark):
    import hashlib

    df = spark.createDataFrame([(7,), (4000000000005,)], "k bigint")
    got = [r[0] for r in df.select(keyed_bucket("k", 1)).collect()]
    want = [int(hashlib.md5(f"1:{k}".encode()).hexdigest()[:8], 16) % 100 for k in (7, 4000000000005)]
    assert got == want
