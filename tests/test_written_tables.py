"""Tables that the screening jobs write besides their result."""

import os

import pytest

from tabularis.operators.persist import temporary_tables, written
from tabularis.plans.pending import latest_followup_outcomes
from tabularis.plans.screening import prepare_stroke_features, quarantined_screenings, validate_screenings
from tests.conftest import folder


def test_validation_writes_both_sets(spark, tmp_path):
    out = str(tmp_path)
    for _ in range(2):  # the same deliveries again change nothing
        result = validate_screenings(spark, folder("odd"), out)
        sets = {r.valid == "true": r["count"] for r in
                spark.read.parquet(f"{out}/screenings").groupBy("valid").count().collect()}
        assert sets[True] == result.where("valid").count()
        assert sets[False] == result.where("reason IS NOT NULL").count()
        assert sets[False] == quarantined_screenings(spark, folder("odd")).count()


def test_prepared_features_are_written(spark, tmp_path):
    result = prepare_stroke_features(spark, folder("odd"), str(tmp_path))
    assert sorted(result.collect()) == sorted(spark.read.parquet(f"{tmp_path}/features").collect())


def test_outcomes_are_carried_on(spark, tmp_path):
    first = latest_followup_outcomes(spark, folder("odd"), f"{tmp_path}/first")
    again = latest_followup_outcomes(spark, folder("odd"), f"{tmp_path}/again", before=f"{tmp_path}/first")
    assert sorted(again.collect()) == sorted(first.collect())
    assert sorted(spark.read.parquet(f"{tmp_path}/again/outcomes").collect()) == sorted(first.collect())


def assert_close(shared, own):
    assert shared.columns == own.columns
    for a, b in zip(sorted(shared.collect()), sorted(own.collect()), strict=True):
        for x, y in zip(a, b):
            assert x == (pytest.approx(y, rel=1e-6) if isinstance(y, (float, list)) else y)


def test_only_own_intermediate_tables_are_removed(spark, tmp_path):
    kept = written(spark.range(3), "before")
    with temporary_tables(spark):
        gone = written(spark.range(5), "inside")
        output = written(spark.range(7), "output", f"{tmp_path}/output")
        assert gone.count() == 5
        paths = [f.removeprefix("file:") for f in gone.inputFiles()]
    assert not any(os.path.exists(os.path.dirname(p)) for p in paths)
    assert kept.count() == 3 and output.count() == 7
