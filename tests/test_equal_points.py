"""Fits and measures on distinct points with weights against those on all rows."""

import random

import pytest
from pyspark.sql import functions as F

from tabularis.operators.clustering import silhouette
from tabularis.operators.features import assemble, with_vector
from tabularis.operators.joint_fits import Run, fit_elastic_nets, fit_ridge_glms
from tabularis.plans import glm, linear
from tabularis.plans.logistic import ELASTIC_NET_PARAM, fit_binomial
from tabularis.plans.points import WEIGHT, equal_points
from tabularis.plans.screening import KEY, LABEL, SLOTS


@pytest.fixture(scope="module")
def rows(spark):
    """A few hundred distinct points, one of which is a third of all rows."""
    rng = random.Random(4)
    data = []
    for k in range(1500):
        slots = [rng.randrange(2) for _ in SLOTS[:-1]] + [rng.randrange(4)] if k % 3 else [1] * len(SLOTS)
        data.append((k, *slots, int(rng.random() < 0.15 + 0.2 * slots[-1])))
    df = spark.createDataFrame(data, ", ".join(f"{c} int" for c in [KEY, *SLOTS, LABEL]))
    return with_vector(df.select("*", assemble(df, SLOTS))).persist()


def test_each_point_is_kept_once(rows):
    points = equal_points(rows)
    assert points.count() == rows.select(*SLOTS, LABEL).distinct().count() < 1100
    assert points.agg(F.sum(WEIGHT)).first()[0] == 1500


@pytest.mark.parametrize("fit", [lambda r, w=None: fit_binomial(r, 0.02, w), glm.fit_rows, linear.fit_rows])
def test_weighted_fits_equal_those_on_all_rows(rows, fit):
    every, distinct = fit(rows), fit(equal_points(rows), WEIGHT)
    assert any(every.weights)
    assert distinct.weights == pytest.approx(every.weights, abs=1e-6)
    assert distinct.intercept == pytest.approx(every.intercept, abs=1e-6)


def test_weighted_silhouette_counts_equal_points(rows):
    by_slot = lambda df: df.withColumn("cluster_id", F.col(SLOTS[-1]))
    every = silhouette(by_slot(rows), "features_vec")
    assert silhouette(by_slot(equal_points(rows)), "features_vec", weight=WEIGHT) == pytest.approx(every, rel=1e-9)


def _jobs(spark, group, work):
    """What ``work`` returns, and how many Spark jobs it took."""
    spark.sparkContext.setJobGroup(group, group)
    try:
        return work(), len(spark.sparkContext.statusTracker().getJobIdsForGroup(group))
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)


def test_joint_fits_equal_single_ones_in_as_many_passes(spark, rows):
    """Each model has its own penalty and rows; twelve of them need hardly more passes than the slowest alone."""
    parted = rows.withColumn("fold", F.col(KEY) % 3)
    points = equal_points(parted, "fold").persist()
    runs = [Run(p, frozenset({0, 1, 2} - {f})) for p in (0.2, 0.02, 0.002, 0.0005) for f in range(3)]
    fit = lambda r: fit_elastic_nets(points, SLOTS, LABEL, WEIGHT, "fold", r, ELASTIC_NET_PARAM)
    together, jobs = _jobs(spark, "together", lambda: fit(runs))
    assert jobs <= 5 + max(_jobs(spark, f"alone {k}", lambda: fit([runs[k]]))[1] for k in (3, 9))
    for k in (0, 4, 11):
        one = fit_binomial(parted.where(F.col("fold").isin(*runs[k].groups)), runs[k].penalty)
        assert [*together[k].weights, together[k].intercept] == pytest.approx([*one.weights, one.intercept], abs=1e-6)


def test_joint_glms_equal_single_ones(rows):
    points = equal_points(rows.withColumn("half", F.col(KEY) % 2), "half")
    fits = fit_ridge_glms(points, SLOTS, LABEL, WEIGHT, "half", [Run(glm.REG_PARAM, frozenset(g)) for g in ({0}, {0, 1})])
    for found, part in zip(fits, (rows.where(F.col(KEY) % 2 == 0), rows)):
        one = glm.fit_rows(part)
        assert [*found.weights, found.intercept] == pytest.approx([*one.weights, one.intercept], abs=1e-7)


def test_one_label_leaves_no_slopes(rows):
    points = equal_points(rows.where(F.col(LABEL) == 0)).withColumn("all", F.lit(0))
    fit = fit_elastic_nets(points, SLOTS, LABEL, WEIGHT, "all", [Run(0.1, frozenset({0}))], ELASTIC_NET_PARAM)[0]
    assert not any(fit.weights) and fit.intercept == float("-inf")
