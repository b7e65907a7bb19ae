"""The features for retraining, from a few screenings made up for the tests."""

import datetime as dt

import pytest

from tabularis.plans import retraining

DAY = [dt.datetime(2025, 1, n) for n in range(1, 5)]
PENDING = ("record_id bigint, site_id int, screened_at timestamp_ntz, received_at timestamp_ntz, gender string, hypertension int, "
           "heart_disease int, ever_married string, work_type string, Residence_type string, avg_glucose_level double, bmi string, "
           "smoking_status string, notes string")


def screened(record, received, gender="Female", bmi="28.9", site=1):
    return (record, site, DAY[0], received, gender, 0, 1, "Yes", "Private", "Urban", 99.9, bmi, "smokes", "a note")


@pytest.fixture
def tables(spark, tmp_path):
    screenings = [(*screened(1, DAY[1]), 0), (*screened(1, DAY[1]), 0), (*screened(1, DAY[2], bmi="N/A", site=None), 1),
                  (*screened(2, DAY[1]), 0), (*screened(2, DAY[2], gender=None), 0), (*screened(3, DAY[1], gender=""), 0)]
    pending = [screened(1, DAY[1], "Male"), screened(1, DAY[1], "Male"), screened(4, DAY[1], None), screened(5, DAY[1], bmi=None)]
    reports = [(1, 1, DAY[2], 0), (2, 1, DAY[3], 1), (3, 4, DAY[2], 1), (4, 5, DAY[2], None), (5, 9, DAY[2], 1)]
    for name, rows, schema in [("screenings", screenings, f"{PENDING}, stroke int"), ("pending_screenings", pending, PENDING),
                               ("followups", reports, "followup_id bigint, record_id bigint, reported_at timestamp_ntz, stroke int")]:
        spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/{name}.parquet")
    return str(tmp_path)


def test_odd_rows_and_repeats(spark, tables):
    got = retraining.build_retraining_set(spark, tables).orderBy("source", "record_id").collect()
    same = (0, 0, 0, 99, 0, 1)
    assert [tuple(r) for r in got] == [("followup", 1, 2, 0, 28, *same, 1), ("screening", 1, 1, 0, 28, *same, 1), ("screening", 3, 0, 0, 28, *same, 0)]


def test_only_columns_of_the_features_are_merged(spark, tables, monkeypatch):
    plans, reused = [], retraining.reused

    def seen(rows):
        plans.append(rows._jdf.queryExecution().executedPlan().toString())
        return reused(rows)

    monkeypatch.setattr(retraining, "reused", seen)
    retraining.build_retraining_set(spark, tables)
    scans = [line for plan in plans for line in plan.splitlines() if "FileScan" in line]
    assert len(scans) == 3
    assert not any(column in scan for scan in scans for column in ("site_id", "screened_at", "notes"))
