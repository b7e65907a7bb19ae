"""Calibration, areas with their range, reasons, group audits and model choice on rows made up for the tests."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tabularis.operators.calibration import calibrated, fit_calibration
from tabularis.operators.features import assemble, with_vector
from tabularis.operators.logistic import StoredLogistic
from tabularis.plans import retraining, risk
from tabularis.plans.screening import KEY, LABEL, SLOTS
from tests.conftest import folder


def test_calibration_is_the_best_rising_function(spark):
    rng = random.Random(5)
    rows = [(s / 40, int(rng.random() < s / 60)) for s in (rng.randrange(40) for _ in range(300))]
    model = fit_calibration(spark.createDataFrame(rows, "score double, stroke int").repartition(5), "score", "stroke")
    at = sorted({s for s, _ in rows})
    groups = [[y for s, y in rows if s == t] for t in at]

    def mean(i, j):
        part = [y for g in groups[i:j + 1] for y in g]
        return sum(part) / len(part)

    want = [max(min(mean(i, k) for k in range(j, len(at))) for i in range(j + 1)) for j in range(len(at))]
    asked = [*at, -1.0, 2.0, (at[3] + at[4]) / 2]
    got = {r.score: r.rate for r in calibrated(spark.createDataFrame([(s,) for s in asked], "score double"), model, "score", "rate").collect()}
    assert [got[s] for s in asked] == pytest.approx([*want, want[0], want[-1], (want[3] + want[4]) / 2])


def test_calibration_without_outcomes_is_null(spark):
    none = fit_calibration(spark.createDataFrame([], "score double, stroke int"), "score", "stroke")
    assert calibrated(spark.createDataFrame([(0.5,)], "score double"), none, "score", "rate").first().rate is None


def test_range_of_the_area_matches_its_variance(spark):
    rng = np.random.default_rng(8)
    positive, negative = rng.normal(0.8, 1, 150).round(1), rng.normal(0, 1, 700).round(1)
    rows = [(float(s), 1) for s in positive] + [(float(s), 0) for s in negative]
    got = risk.area_range(spark.createDataFrame(rows, "score double, stroke int"))
    won = (positive[:, None] > negative) + (positive[:, None] == negative) / 2
    error = math.sqrt(won.mean(axis=1).var(ddof=1) / 150 + won.mean(axis=0).var(ddof=1) / 700)
    r = got.first()
    assert (r.positives, r.negatives, r.auc) == (150, 700, pytest.approx(won.mean()))
    assert r.std_error == pytest.approx(error, rel=0.1)
    assert (r.lower, r.upper) == pytest.approx((r.auc - 1.96 * error, r.auc + 1.96 * error), abs=0.3 * error)
    again = risk.area_range(spark.createDataFrame(rows[::-1], "score double, stroke int").repartition(3))
    assert again.first() == pytest.approx(r)


@pytest.mark.parametrize("rows", [[], [(0.5, 1), (0.7, 1)]])
def test_area_needs_both_outcomes(spark, rows):
    r = risk.area_range(spark.createDataFrame(rows, "score double, stroke int")).first()
    assert tuple(r) == (len(rows), 0, None, None, None, None)


def test_small_samples_keep_the_area_in_its_range(spark):
    r = risk.area_range(spark.createDataFrame([(0.9, 1), (0.5, 0), (0.5, 1), (0.1, 0)], "score double, stroke int")).first()
    assert 0 <= r.lower <= r.auc == 0.875 <= r.upper <= 1


def test_reasons_come_in_falling_order(spark):
    weights = [0.5, 0.0, -1.0] + [0.0] * 6
    model = risk.RiskModel(None, StoredLogistic(SLOTS, weights, 0.1), dict.fromkeys(SLOTS, 2.0))
    row = spark.createDataFrame([(3, 9, 4, *[2] * 6)], ", ".join(f"{s} int" for s in SLOTS))
    reasons = row.select(F.explode(model.reasons()).alias("r")).select("r.*").collect()
    assert [tuple(r) for r in reasons[:2]] == [(1, SLOTS[0], 3, 0.5), (2, SLOTS[1], 9, 0.0)]
    assert tuple(reasons[-1]) == (9, SLOTS[2], 4, -2.0)
    assert [r.slot for r in reasons[1:8]] == [SLOTS[1], *SLOTS[3:]]


def test_groups_with_odd_values(spark):
    rows = [(0.1, 0, 7.9, "F"), (0.9, 1, 5.0, "F"), (0.4, 1, float("nan"), None), (0.2, 0, None, None), (0.3, 0, 70.0, "f")]
    known = spark.createDataFrame(rows, "score double, stroke int, age double, gender string").withColumns(
        {"Residence_type": F.lit("Urban"), "region": F.lit(None).cast("string")})
    got = {(r.attribute, r.value): r for r in risk.scores_by_group(known).collect()}
    assert {k for k in got if k[0] == "age_decade"} == {("age_decade", v) for v in ("0", "70", None)}
    assert got["gender", "F"][2:] == (2, 1, 0.5, 0.5, 1.0)
    assert got["gender", None].records == 2 and got["gender", "f"].auc is None
    assert got["region", None].records == got["Residence_type", "Urban"].records == 5


def test_better_model_is_chosen(spark):
    """Screenings say nothing about later outcomes, which follow one slot; the retrained model learns that."""
    rng = random.Random(6)
    rows = []
    for k in range(3000):
        slots = [rng.randrange(2) for _ in SLOTS]
        later = k % 3 > 0
        rows.append((k, *slots, slots[0] if later else rng.randrange(2), "followup" if later else "screening"))
    df = spark.createDataFrame(rows, ", ".join(f"{c} int" for c in [KEY, *SLOTS, LABEL]) + ", source string")
    points = with_vector(df.select("*", assemble(df, SLOTS))).persist()
    result, _ = retraining.compared_models(points, 0.01)
    current, retrained = result
    assert (current[0], current[1], current[-1], retrained[-1]) == ("current", 1000, False, True)
    assert current[2] == retrained[2] == 3000 - retrained[1] and retrained[5] > 0.99 > current[5]
    untested, _ = retraining.compared_models(points.where("source = 'screening'"), 0.01)
    assert [r[1:] for r in untested] == [(1000, 0, 0, None, None, True), (1000, 0, 0, None, None, False)]


def test_worklist_and_retrained_model_are_stored(spark, tmp_path):
    """One site's list can be read alone, and the stored model scores like the one that was fitted."""
    data = folder("odd")
    listed = risk.followup_worklist_job(spark, data, f"{tmp_path}/list").collect()
    known = {r.record_id for r in risk._outcomes(spark, data).collect()}
    assert listed and not known & {r.record_id for r in listed}
    for site in {r.site_id for r in listed}:
        mine = sorted((r.rank, -r.score, r.record_id) for r in listed if r.site_id == site)
        assert [r[0] for r in mine] == list(range(1, len(mine) + 1)) and len(mine) <= risk.LIST_LENGTH
        assert [r[1:] for r in mine] == sorted(r[1:] for r in mine)
    site = next(r.site_id for r in listed if r.site_id)
    assert spark.read.parquet(f"{tmp_path}/list/worklist/site_id={site}").count() == sum(r.site_id == site for r in listed)
    retraining.retrain_risk_model_job(spark, data, f"{tmp_path}/model")
    fitted, model = retraining.stored_risk_model(spark, f"{tmp_path}/model")
    scored = risk.RiskModel(fitted, model, {}).scored(spark, data)
    assert scored.where("score > 0 AND score < 1").count() == scored.count() > 0
