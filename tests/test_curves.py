"""Threshold curves on hand-made scores (invented), against brute force."""

from __future__ import annotations

import numpy as np
import pytest

from tabularis.operators import curves

FIVE = [(0.9, 1), (0.7, 0), (0.5, 0), (0.3, 1), (0.1, 0)]


def _counts(spark, rows, parts=1):
    df = spark.createDataFrame(rows, "score double, y int").repartition(parts)
    return curves.cumulative_counts(df, "score", "y")


def brute_auc(rows):
    pos = [s for s, y in rows if y == 1]
    neg = [s for s, y in rows if y == 0]
    wins = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p in pos for n in neg)
    return wins / (len(pos) * len(neg))


def test_five_rows_area_and_best_f1(spark):
    cc = _counts(spark, FIVE)
    assert curves.roc_auc(cc).first()["auc"] == pytest.approx(2 / 3, abs=1e-15)
    f1 = {r["threshold"]: r["f1"] for r in curves.f1_by_threshold(cc).collect()}
    assert f1[0.9] == pytest.approx(2 / 3) and f1[0.3] == pytest.approx(2 / 3)
    best = curves.best_threshold(curves.f1_by_threshold(cc)).first()
    assert best["threshold"] == 0.9 and best["f1"] == pytest.approx(2 / 3)


def test_roc_has_end_points_and_never_falls(spark):
    cc = _counts(spark, FIVE)
    roc = sorted(curves.roc_curve(cc).collect(), key=lambda r: r["point_no"])
    assert (roc[0]["fpr"], roc[0]["tpr"]) == (0.0, 0.0) and roc[0]["threshold"] is None
    assert (roc[-1]["fpr"], roc[-1]["tpr"]) == (1.0, 1.0) and roc[-1]["threshold"] is None
    assert len(roc) == len(FIVE) + 2
    for a, b in zip(roc, roc[1:]):
        assert b["fpr"] >= a["fpr"] and b["tpr"] >= a["tpr"]


def test_equal_scores_give_half(spark):
    cc = _counts(spark, [(0.4, 1), (0.4, 0), (0.4, 0)])
    assert curves.roc_auc(cc).first()["auc"] == pytest.approx(0.5)
    assert curves.roc_curve(cc).count() == 3


@pytest.mark.parametrize("parts", [1, 4])
def test_random_scores_match_brute_force(spark, parts):
    rng = np.random.default_rng(3)
    scores = np.round(rng.random(600), 2)
    labels = (rng.random(600) < scores).astype(int)
    rows = [(float(s), int(y)) for s, y in zip(scores, labels)]
    cc = _counts(spark, rows, parts)
    assert curves.roc_auc(cc).first()["auc"] == pytest.approx(brute_auc(rows), abs=1e-12)
    pp = {r["threshold"]: r["predicted_positive"] for r in curves.f1_by_threshold(cc).collect()}
    for t in (0.1, 0.5, 0.9):
        assert pp[t] == sum(1 for s, _ in rows if s >= t)


def test_binned_curve_is_thinned_and_on_the_exact_curve(spark):
    rng = np.random.default_rng(5)
    scores = rng.random(4500)
    labels = (rng.random(4500) < scores).astype(int)
    rows = [(float(s), int(y)) for s, y in zip(scores, labels)]
    cc = _counts(spark, rows, 4)
    exact = {(r["fpr"], r["tpr"]) for r in curves.roc_curve(cc).collect()}
    binned = sorted(curves.binned_roc(cc).collect(), key=lambda r: r["point_no"])
    assert len(binned) <= 1002
    assert all((r["fpr"], r["tpr"]) in exact for r in binned)
    xs = [r["fpr"] for r in binned]
    ys = [r["tpr"] for r in binned]
    area = sum((x1 - x0) * (y0 + y1) / 2 for x0, x1, y0, y1 in zip(xs, xs[1:], ys, ys[1:]))
    assert area == pytest.approx(brute_auc(rows), abs=1e-3)
