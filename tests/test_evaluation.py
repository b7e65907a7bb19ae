"""Areas, quantiles, per-site fits, back-tests and penalty choice on planted rows."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tabularis.operators.curves import auc_by_group
from tabularis.operators.features import assemble, with_vector
from tabularis.operators.quantiles import group_quantiles
from tabularis.plans.evaluation import _backtest, cross_validated
from tabularis.plans.pending import fit_each_site
from tabularis.plans.screening import KEY, LABEL, SLOTS


@pytest.fixture(scope="module")
def prepared(spark):
    """Site 1: one slot nearly decides the label; site 2: none does; site 3: no stroke."""
    rng = random.Random(4)
    rows = []
    for k in range(1500):
        site, flag = 1 + k % 3, rng.randrange(2)
        slots = [rng.randrange(3) for _ in SLOTS]
        slots[-1] = flag
        stroke = {1: flag if rng.random() < 0.95 else 1 - flag, 2: rng.randrange(2), 3: 0}[site]
        rows.append((k, *slots, stroke, site, 2019 + k % 4))
    columns = [KEY, *SLOTS, LABEL, "site_id", "year"]
    return spark.createDataFrame(rows, ", ".join(f"{c} int" for c in columns)).persist()


def test_area_of_each_group(spark):
    rng = random.Random(1)
    rows = [(g, rng.choice([-0.0, 0.0, rng.random() * 3 - 1]), rng.randrange(2)) for g in ("a", None) for _ in range(300)]
    rows += [("one outcome", 0.5, 1)]
    got = {r.g: r.auc for r in auc_by_group(spark.createDataFrame(rows, "g string, s double, y int"), ["g"], "s", "y").collect()
           if r.g}
    pairs = [(p > n) + (p == n) / 2 for g, p, y in rows if g == "a" and y for h, n, z in rows if h == "a" and not z]
    assert got == {"a": pytest.approx(sum(pairs) / len(pairs), abs=1e-12), "one outcome": None}


def test_quantiles_of_each_group(spark):
    rng = random.Random(2)
    values = {"a": [rng.randrange(-500, 500) for _ in range(401)], None: [7], "b": [5, 5, 5, 9]}
    rows = spark.createDataFrame([(g, v) for g, vs in values.items() for v in vs], "g string, v bigint")
    for r in group_quantiles(rows, ["g"], "v", {"low": 0.1, "mid": 0.5, "high": 0.99}, width=60).collect():
        assert r.n == len(values[r.g])
        assert (r.low, r.mid, r.high) == pytest.approx(tuple(np.quantile(values[r.g], [0.1, 0.5, 0.99])))


def test_only_sites_with_slopes_are_fitted(prepared):
    got = {(r.site_id, r.term): r.estimate for r in fit_each_site(prepared).collect()}
    assert len(got) == 3 * (len(SLOTS) + 1)
    assert all(got[3, t] is None for t in [*SLOTS, "intercept"])
    assert all(got[2, t] == 0 for t in SLOTS)
    ones, n = prepared.where("site_id = 2").agg(F.sum(LABEL), F.count("*")).first()
    assert got[2, "intercept"] == pytest.approx(math.log(ones / (n - ones)))
    # With one active slot x of deviation s, the slope w solves cov(y - p, x) = s * 0.3 * (0.8 + 0.2 * w * s).
    assert [t for t in SLOTS if got[1, t]] == [SLOTS[-1]]
    x, y = np.array(prepared.where("site_id = 1").select(SLOTS[-1], LABEL).collect(), float).T
    w, s = got[1, SLOTS[-1]], x.std(ddof=1)
    p = 1 / (1 + np.exp(-(got[1, "intercept"] + w * x)))
    assert (y - p).mean() == pytest.approx(0, abs=1e-5)
    assert ((y - p) * x).mean() == pytest.approx(s * 0.3 * (0.8 + 0.2 * w * s), abs=1e-5)


def test_backtest_uses_earlier_years_only(spark, prepared):
    points = with_vector(prepared.where("site_id = 1").select(KEY, *SLOTS, LABEL, "year", assemble(prepared, SLOTS)))
    first = {r.year: r for r in _backtest(spark, points).collect()}
    assert [(y, r.train_rows) for y, r in sorted(first.items())] == [(2020, 125), (2021, 250), (2022, 375)]
    assert all(r.auc > 0.85 for r in first.values())
    turned = points.withColumn(LABEL, F.when(F.col("year") == 2022, 1 - F.col(LABEL)).otherwise(F.col(LABEL)))
    later = {r.year: r for r in _backtest(spark, turned).collect()}
    assert later[2021] == first[2021]
    assert later[2022].auc == pytest.approx(1 - first[2022].auc) and later[2022].expected == pytest.approx(first[2022].expected)


def test_penalty_with_slopes_is_chosen(prepared):
    rows = prepared.where("site_id = 1").select(KEY, *SLOTS, LABEL, assemble(prepared, SLOTS))
    result, chosen = cross_validated(with_vector(rows))
    losses = {penalty: loss for penalty, loss, _, _ in result}
    assert chosen == max(p for p in losses if losses[p] <= 1.0001 * min(losses.values())) < 0.3
    assert sum(r[3] for r in result) == 1 and all(r[2] > 0.85 for r in result)
