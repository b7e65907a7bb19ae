"""Version merging and validation on hand-made deliveries (invented)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tabularis.operators.validation import first_failure, is_flag, is_present
from tabularis.operators.persist import SideOutputs
from tabularis.operators.versions import one_per_key, upsert_versions

T0 = dt.datetime(2024, 1, 1)
SCHEMA = "record_id bigint, received_at timestamp, bmi string, note string"
ROWS = [
    (1, T0, None, "a"),
    (1, T0, None, "a"),  # exact repeat
    (1, T0 + dt.timedelta(days=3), "28.1", None),  # later version replaces the whole row
    (2, T0, "30", "b"),
    (3, T0 + dt.timedelta(days=1), "N/A", "c"),
    (3, T0, "25", "d"),  # older delivery arriving in any order
]


def _as_set(df):
    return sorted(tuple(r) for r in df.collect())


def _upsert(spark, rows, folder, before=None):
    deliveries = spark.createDataFrame(rows, SCHEMA).repartition(3)
    return upsert_versions(deliveries, "record_id", "received_at", SideOutputs(spark, str(folder), "versions"), before and str(before))


def test_upsert_keeps_latest_whole_row(spark, tmp_path):
    got = {r["record_id"]: r for r in _upsert(spark, ROWS, tmp_path).collect()}
    assert got[1]["bmi"] == "28.1" and got[1]["note"] is None and got[1]["versions"] == 2
    assert got[2]["versions"] == 1
    assert got[3]["bmi"] == "N/A" and got[3]["versions"] == 2


def test_upsert_ignores_order_batches_and_replays(spark, tmp_path):
    once = set(_upsert(spark, ROWS, tmp_path / "once").collect())
    _upsert(spark, ROWS[3:], tmp_path / "first")
    second = _upsert(spark, ROWS[:4], tmp_path / "second", tmp_path / "first")
    assert set(second.collect()) == once
    again = _upsert(spark, ROWS * 2, tmp_path / "again", tmp_path / "second")
    assert again.count() == len(once) and set(again.collect()) == once
    assert set(spark.read.parquet(str(tmp_path / "again" / "current")).collect()) == once


def test_one_per_key_collapses_copies(spark):
    df = spark.createDataFrame([(1, "x"), (1, "x"), (2, "y")], "k int, v string")
    assert _as_set(one_per_key(df, "k")) == [(1, "x"), (2, "y")]


def test_first_failure_reports_first_failing_check_in_order(spark):
    df = spark.createDataFrame(
        [(None, 2), ("a", 2), ("a", 1), (None, None)], "g string, h int"
    )
    checks = [("g", is_present("g")), ("h", is_flag("h"))]
    got = [r[0] for r in df.select(first_failure(checks)).collect()]
    assert got == ["g", "h", None, "g"]
