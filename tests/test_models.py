"""Model fits against NumPy statements of their optimality conditions, on
planted data made up for the tests."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tabularis.operators.clustering import (
    assign, centers, fit_bisecting, fit_kmeans, nearest_center, silhouette,
)
from tabularis.operators.features import with_vector, assemble
from tabularis.operators.glm import deviance_residual, fit_glm
from tabularis.operators.linear import fit_linear, regression_metrics
from tabularis.operators.logistic import fit_logistic, fit_multinomial
from tabularis.operators.trees import fit_regression_tree, fit_slot_indexer

SLOTS = ["a", "b", "c"]


def planted(spark, n=3000, seed=0, kind="linear"):
    rng = np.random.default_rng(seed)
    x = np.column_stack([rng.normal(size=n), rng.integers(0, 4, size=n), rng.normal(5, 2, size=n)])
    if kind == "linear":
        y = 2.0 * x[:, 0] - 1.0 * x[:, 1] + 0.3 * x[:, 2] + rng.normal(size=n)
    else:
        margin = 1.5 * x[:, 0] - 0.8 * x[:, 1] + 0.2 * x[:, 2] - 0.5
        y = (rng.random(n) < 1 / (1 + np.exp(-margin))).astype(float)
    pdf = pd.DataFrame(x, columns=SLOTS)
    pdf["y"] = y
    pdf["record_id"] = np.arange(n)
    df = spark.createDataFrame(pdf)
    return with_vector(df.select("*", assemble(df, SLOTS))), x, y


def elastic_net_numpy(x, y, lam, alpha, iters=5000):
    """Coordinate descent on the standardised elastic-net problem."""
    sx = x.std(axis=0)
    sy = y.std()
    z = (x - x.mean(axis=0)) / sx
    t = (y - y.mean()) / sy
    n, d = z.shape
    u = np.zeros(d)
    pen = lam / sy
    for _ in range(iters):
        for j in range(d):
            r = t - z @ u + z[:, j] * u[j]
            rho = z[:, j] @ r / n
            u[j] = np.sign(rho) * max(abs(rho) - pen * alpha, 0) / (1 + pen * (1 - alpha))
    w = u * sy / sx
    return w, y.mean() - w @ x.mean(axis=0)


def test_linear_fit_is_the_elastic_net_minimiser(spark):
    df, x, y = planted(spark)
    fit = fit_linear(df, "features_vec", "y", SLOTS, max_iter=10, reg_param=0.3, elastic_net_param=0.5)
    w, b = elastic_net_numpy(x, y, 0.3, 0.5)
    assert fit.weights == pytest.approx(list(w), rel=1e-4, abs=1e-6)
    assert fit.intercept == pytest.approx(b, rel=1e-4, abs=1e-6)
    trace = [r["objective"] for r in fit.trace(spark).orderBy("iteration").collect()]
    assert trace[0] == pytest.approx(0.5) and len(trace) == fit.iterations + 1
    assert min(trace) == pytest.approx(trace[-1], abs=1e-6)


def test_linear_residuals_sum_to_zero_and_metrics(spark):
    df, x, y = planted(spark)
    fit = fit_linear(df, "features_vec", "y", SLOTS)
    pred = df.select("y", fit.prediction().alias("p"))
    res = pred.agg(F.sum(F.col("y") - F.col("p"))).first()[0]
    assert abs(res) / len(y) < 1e-6
    m = regression_metrics(pred, "y", "p").first()
    p = np.array(fit.weights) @ x.T + fit.intercept
    assert m["rmse"] == pytest.approx(np.sqrt(np.mean((y - p) ** 2)), rel=1e-9)
    assert m["r2"] == pytest.approx(1 - np.sum((y - p) ** 2) / np.sum((y - y.mean()) ** 2), rel=1e-9)


def test_penalty_can_zero_the_linear_model(spark):
    rng = np.random.default_rng(1)
    x = rng.normal(size=(2000, 3))
    y = (rng.random(2000) < 0.05).astype(float)
    pdf = pd.DataFrame(x, columns=SLOTS)
    pdf["y"] = y
    df = spark.createDataFrame(pdf)
    df = with_vector(df.select("*", assemble(df, SLOTS)))
    fit = fit_linear(df, "features_vec", "y", SLOTS)
    assert fit.weights == [0.0, 0.0, 0.0]
    assert fit.intercept == pytest.approx(y.mean())


def logistic_subgradient_ok(x, y, w, b, lam, alpha, tol):
    """KKT conditions of the standardised elastic-net logistic objective."""
    s = x.std(axis=0, ddof=1)
    p = 1 / (1 + np.exp(-(x @ w + b)))
    assert abs(np.mean(p - y)) < tol
    grad_v = (x.T @ (p - y) / len(y)) / s  # gradient of the mean log-loss in v = w * s
    v = w * s
    for g, vj in zip(grad_v, v):
        if vj != 0:
            assert abs(g + lam * alpha * np.sign(vj) + lam * (1 - alpha) * vj) < tol
        else:
            assert abs(g) <= lam * alpha + tol


def test_logistic_fit_meets_optimality_conditions(spark):
    df, x, y = planted(spark, kind="logistic")
    fit = fit_logistic(df, "features_vec", "y", SLOTS, max_iter=10, reg_param=0.01, elastic_net_param=0.8)
    logistic_subgradient_ok(x, y, np.array(fit.weights), fit.intercept, 0.01, 0.8, 1e-3)
    scored = df.select(fit.score().alias("s")).toPandas()["s"].to_numpy()
    want = 1 / (1 + np.exp(-(x @ np.array(fit.weights) + fit.intercept)))
    assert np.allclose(scored, want, atol=1e-12)


def test_all_zero_logistic_intercept_is_log_odds(spark):
    rng = np.random.default_rng(2)
    x = rng.normal(size=(3000, 3))
    y = (rng.random(3000) < 0.07).astype(float)
    pdf = pd.DataFrame(x, columns=SLOTS)
    pdf["y"] = y
    df = spark.createDataFrame(pdf)
    df = with_vector(df.select("*", assemble(df, SLOTS)))
    fit = fit_logistic(df, "features_vec", "y", SLOTS)
    m = y.sum()
    assert fit.weights == [0.0, 0.0, 0.0]
    assert fit.intercept == pytest.approx(np.log(m / (len(y) - m)), abs=1e-6)
    trace = [r["objective"] for r in fit.trace(spark).orderBy("iteration").collect()]
    q = m / len(y)
    assert trace[0] == pytest.approx(-(q * np.log(q) + (1 - q) * np.log(1 - q)), abs=1e-9)


def test_multinomial_two_classes_are_mirror_images(spark):
    df, x, y = planted(spark, kind="logistic")
    rows = fit_multinomial(df, "features_vec", "y", SLOTS, reg_param=0.01).coefficients(spark).collect()
    by = {(r["class_id"], r["term"]): r["estimate"] for r in rows}
    for t in [*SLOTS, "intercept"]:
        assert by[(0, t)] == pytest.approx(-by[(1, t)], abs=1e-6)


def test_glm_is_the_penalised_irls_fixed_point(spark):
    df, x, y = planted(spark, kind="logistic")
    lam = 0.3
    fit = fit_glm(df, "features_vec", "y", SLOTS, max_iter=25, reg_param=lam)
    w, b = np.array(fit.weights), fit.intercept
    mu = 1 / (1 + np.exp(-(x @ w + b)))
    big_w = np.sum(mu * (1 - mu))
    assert abs(np.sum(y - mu)) / len(y) < 1e-6
    assert np.allclose(x.T @ (y - mu), lam * big_w * w, rtol=1e-4, atol=1e-4)
    inf = {r["term"]: r for r in fit.inference(spark).collect()}
    a = np.column_stack([x, np.ones(len(y))])
    h = (a * (mu * (1 - mu))[:, None]).T @ a
    h[np.arange(3), np.arange(3)] += lam * big_w
    se = np.sqrt(np.diag(np.linalg.inv(h)))
    for i, t in enumerate([*SLOTS, "intercept"]):
        assert inf[t]["std_error"] == pytest.approx(se[i], rel=1e-3)
    res = df.select(deviance_residual("y", fit.mean()).alias("r")).toPandas()["r"].to_numpy()
    stats = fit.fit_stats(spark).first()
    assert np.sum(res ** 2) == pytest.approx(stats["deviance"], rel=1e-6)
    assert stats["aic"] == pytest.approx(stats["deviance"] + 2 * 4, rel=1e-9)


def test_regression_leaves_predict_their_training_mean(spark):
    df, x, y = planted(spark)
    indexer = fit_slot_indexer(df, "features_vec")
    indexed = indexer.transform(df)
    model = fit_regression_tree(indexed, "indexed_features", "y")
    pred = model.transform(indexed).groupBy("prediction").agg(F.avg("y").alias("m"), F.count("*").alias("n"))
    rows = pred.collect()
    assert len(rows) <= 32
    for r in rows:
        assert r["prediction"] == pytest.approx(r["m"], rel=1e-9, abs=1e-9)
    assert model.depth <= 5
    assert model.numNodes <= 63 and model.numNodes % 2 == 1


def blobs(spark, n=800):
    rng = np.random.default_rng(9)
    cid = np.arange(n) % 4
    base = np.array([[0, 0], [100, 0], [0, 100], [100, 100]], dtype=float)
    pts = base[cid] + rng.normal(scale=1.0, size=(n, 2))
    pdf = pd.DataFrame(pts, columns=["p", "q"])
    pdf["blob"] = cid
    df = spark.createDataFrame(pdf)
    return with_vector(df.select("*", assemble(df, ["p", "q"]))), pts, cid


@pytest.mark.parametrize("parts", [1, 4])
def test_kmeans_recovers_planted_blobs(spark, parts):
    df, pts, cid = blobs(spark)
    df = df.repartition(parts)
    model = fit_kmeans(df, "features_vec", k=4, seed=1)
    out = assign(model, df).select("blob", "cluster_id").distinct().collect()
    assert len(out) == 4 and len({r["cluster_id"] for r in out}) == 4
    cs = centers(model)
    got = assign(model, df).select("features", "cluster_id").toPandas()
    for f, c in zip(got["features"], got["cluster_id"]):
        d = [sum((a - b) ** 2 for a, b in zip(f, cc)) for cc in cs]
        assert d[c] == min(d)


def test_bisecting_gives_at_most_k_nonempty_leaves(spark):
    df, pts, cid = blobs(spark)
    model = fit_bisecting(df, "features_vec", k=4, seed=1)
    sizes = assign(model, df).groupBy("cluster_id").count().collect()
    assert 1 <= len(sizes) <= 4 and all(r["count"] > 0 for r in sizes)


def test_silhouette_examples(spark):
    def sil(rows):
        df = spark.createDataFrame(rows, "x double, cluster_id int")
        df = with_vector(df.select("*", F.array("x").alias("features")))
        return silhouette(df, "features_vec")

    assert sil([(0.0, 0), (2.0, 0), (10.0, 1), (12.0, 1)]) == pytest.approx(0.959216, abs=1e-6)
    assert sil([(0.0, 0), (2.0, 0), (10.0, 1)]) == pytest.approx(0.6325, abs=1e-4)


def test_nearest_center_ties_go_to_lower_id(spark):
    df = spark.createDataFrame([([1.0, 0.0],), ([3.0, 0.0],)], "features array<double>")
    cid, dist = nearest_center("features", [[0.0, 0.0], [2.0, 0.0], [4.0, 0.0]])
    rows = df.select(cid.alias("c"), dist.alias("d")).collect()
    assert [(r["c"], r["d"]) for r in rows] == [(0, 1.0), (1, 1.0)]
