"""The model jobs on screenings made up for the tests, whose strokes follow a known rule.

A patient with low glucose has a stroke exactly with hypertension, one with high
glucose exactly with heart disease, and both often occur together.
"""

import os
import subprocess
import sys

import numpy as np
import pandas as pd
import pytest

from tabularis.functions.hashing import keyed_bucket
from tabularis.plans import clusters, glm, linear, logistic, screening, trees
from tabularis.plans.screening import KEY, LABEL, SLOTS

ROWS = 3000
TIMES = {"screened_at": pd.Timestamp("2024-01-01"), "received_at": pd.Timestamp("2024-01-02")}


def raw_rows(rng, n, first_id):
    hypertension = rng.integers(0, 2, n)
    heart = np.where(rng.random(n) < 0.8, hypertension, 1 - hypertension)
    high = rng.integers(0, 2, n)
    rows = pd.DataFrame({
        KEY: np.arange(first_id, first_id + n), "site_id": np.arange(n) % 3, **TIMES,
        "gender": rng.choice(["Female", "Male"], n), "hypertension": hypertension, "heart_disease": heart,
        "ever_married": rng.choice(["Yes", "No"], n), "work_type": rng.choice(["Private", "Govt_job", "children"], n),
        "Residence_type": rng.choice(["Urban", "Rural"], n), "avg_glucose_level": 80.0 + 120 * high + rng.integers(0, 9, n),
        "bmi": rng.integers(20, 40, n).astype(str), "smoking_status": rng.choice(["smokes", "Unknown"], n),
    })
    return rows, np.where(high, heart, hypertension)


@pytest.fixture(scope="module")
def planted(spark, tmp_path_factory):
    folder, rng = str(tmp_path_factory.mktemp("screenings")), np.random.default_rng(3)
    known, strokes = raw_rows(rng, ROWS, 1)
    waiting, outcomes = raw_rows(rng, 300, 10_001)
    waiting.loc[0, "gender"] = "Other"  # no code
    waiting.loc[1, "work_type"] = None
    reports = pd.DataFrame({"followup_id": range(300), KEY: waiting[KEY], "reported_at": TIMES["received_at"], LABEL: outcomes})
    tables = {"screenings": known.assign(stroke=strokes), "pending_screenings": pd.concat([waiting, waiting[5:9]]),
              "followups": reports[::2]}
    for name, rows in tables.items():
        df = spark.createDataFrame(rows)
        df.select(*[df[c].cast("timestamp_ntz" if t == "timestamp" else "int" if t == "bigint" and c in (
            LABEL, "site_id", "hypertension", "heart_disease") else t).alias(c) for c, t in df.dtypes]).write.parquet(f"{folder}/{name}.parquet")
    return folder


@pytest.fixture(scope="module")
def points(spark, planted):
    rows = screening.prepare_stroke_features(spark, planted).toPandas().sort_values(KEY)
    return rows, rows[SLOTS].to_numpy(float), rows[LABEL].to_numpy(float)


def estimates(df):
    return {r.term: r.estimate for r in df.collect()}


def elastic_net_logistic(x, y, lam, alpha, copies=1):
    """Minimiser by proximal gradient steps in standardised slots; ``copies`` counts each slope in the penalty."""
    s = x.std(axis=0, ddof=1)
    z = np.column_stack([(x - x.mean(axis=0)) / s, np.ones(len(y))])
    step = 4 / np.linalg.eigvalsh(z.T @ z / len(y))[-1] / copies
    v = np.zeros(z.shape[1])
    for _ in range(20000):
        before = v
        v = v - step * copies * (z.T @ (1 / (1 + np.exp(-copies * (z @ v))) - y) / len(y))
        shrink = step * lam * copies
        v[:-1] = np.sign(v[:-1]) * np.maximum(np.abs(v[:-1]) - shrink * alpha, 0) / (1 + shrink * (1 - alpha))
        if np.abs(v - before).max() < 1e-12:
            break
    w = v[:-1] / s
    return [*w, v[-1] - w @ x.mean(axis=0)]


def test_binomial_fit_reaches_the_minimum(spark, planted, points):
    _, x, y = points
    want = elastic_net_logistic(x, y, 0.3, 0.8)
    assert sum(w != 0 for w in want[:-1]) >= 2
    got = estimates(logistic.logit_fit(spark, planted))
    assert [got[t] for t in [*SLOTS, "intercept"]] == pytest.approx(want, rel=1e-4, abs=1e-6)
    trace = [r.objective for r in logistic.logit_trace(spark, planted).orderBy("iteration").collect()]
    assert trace[-1] == pytest.approx(min(trace), abs=1e-9)


def test_softmax_fit_reaches_the_minimum(spark, planted, points):
    _, x, y = points
    want = elastic_net_logistic(x, y, 0.3, 0.8, copies=2)
    rows = logistic.multinomial_fit(spark, planted).where("class_id = 1")
    got = estimates(rows)
    assert [got[t] for t in [*SLOTS, "intercept"]] == pytest.approx(want, rel=1e-4, abs=1e-6)


def test_glm_reaches_its_fixed_point(spark, planted, points):
    _, x, y = points
    got = estimates(glm.glm_fit(spark, planted))
    w = np.array([got[s] for s in SLOTS])
    mu = 1 / (1 + np.exp(-(x @ w + got["intercept"])))
    assert np.mean(y - mu) == pytest.approx(0, abs=1e-8)
    assert x.T @ (y - mu) == pytest.approx(0.3 * np.sum(mu * (1 - mu)) * w, rel=1e-5, abs=1e-5)
    job = glm.glm_job(spark, planted).first()
    assert job.rows == ROWS and job.deviance == pytest.approx(-2 * np.sum(np.log(np.where(y == 1, mu, 1 - mu))), rel=1e-6)


def test_decisions_use_the_best_threshold(spark, planted):
    rows = logistic.apply_threshold(spark, planted).toPandas()

    def f1(threshold):
        chosen = rows.score >= threshold
        return 2 * (chosen & (rows.stroke == 1)).sum() / (chosen.sum() + (rows.stroke == 1).sum())

    best = max(rows.score.unique(), key=lambda t: (f1(t), t))
    assert ((rows.score >= best).astype(int) == rows.predicted).all()
    job = logistic.logistic_regression_job(spark, planted).first()
    ranks = rows.score.rank()
    ones = (rows.stroke == 1).sum()
    auc = (ranks[rows.stroke == 1].sum() - ones * (ones + 1) / 2) / (ones * (ROWS - ones))
    assert (job.rows, job.predicted_positive) == (ROWS, rows.predicted.sum())
    assert (job.auc, job.best_threshold, job.best_f1) == pytest.approx((auc, best, f1(best)))


def test_trees_find_the_rule(spark, planted):
    found = trees.tree_classify(spark, planted).toPandas()
    assert len(found) == spark.range(1, ROWS + 1).where(keyed_bucket("id") >= 40).count()
    assert (found.prediction == found.stroke).all()
    assert trees.classification_error(spark, planted).first()[1:] == (1.0, 0.0)
    counts = {(r.stroke, r.prediction): r.rows for r in trees.tree_confusion_counts(spark, planted).collect()}
    ones = int(found.stroke.sum())
    assert counts == {(0, 0): len(found) - ones, (0, 1): 0, (1, 0): 0, (1, 1): ones}
    assert trees.holdout_rmse(spark, planted).first().rmse == pytest.approx(0, abs=1e-9)
    # Three slots decide; greedy splits need two or three levels for them.
    for r in trees.tree_summary(spark, planted).collect():
        assert 2 <= r.depth <= 3 and 7 <= r.num_nodes <= 15
    job = trees.tree_classification_job(spark, planted).first()
    assert (job.train_rows + job.test_rows, job.accuracy) == (ROWS, 1.0)
    assert trees.tree_regression_job(spark, planted).first().rmse == pytest.approx(0, abs=1e-9)


def test_another_process_grows_the_same_tree(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    code = f"""
from pyspark.sql import SparkSession
from tabularis.plans import trees
spark = SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false").config("spark.sql.shuffle.partitions", "3").getOrCreate()
print("tree", trees.tree_regress(spark, {folder!r}).selectExpr("sum(hash(record_id, round(prediction, 9)))").first()[0])
"""
    done = subprocess.run([sys.executable, "-c", code], capture_output=True, text=True, timeout=300, cwd=os.path.dirname(os.path.dirname(__file__)))
    here = trees.tree_regress(spark, folder).selectExpr("sum(hash(record_id, round(prediction, 9)))").first()[0]
    assert f"tree {here}" in done.stdout


def test_linear_job_reports_both_parts(spark, planted, points):
    rows, x, y = points
    fits = {(r.part, r.term): r.estimate for r in linear.linreg_per_split(spark, planted).collect()}
    job = {r.part: r for r in linear.linear_regression_job(spark, planted).collect()}
    bucket = {r.record_id: r.bucket for r in screening.train_test_split(spark, planted).collect()}
    train = np.array([bucket[k] < 20 for k in rows[KEY]])
    for part, mine in (("train", train), ("test", ~train)):
        error = y[mine] - x[mine] @ np.array([fits[part, s] for s in SLOTS]) - fits[part, "intercept"]
        assert job[part].rows == mine.sum() and job[part].rmse == pytest.approx(np.sqrt(np.mean(error ** 2)))


def test_cluster_jobs_agree_with_their_assignments(spark, planted, points):
    rows = points[0].set_index(KEY)
    for job, own in ((clusters.kmeans_job, clusters.kmeans_assign), (clusters.bisecting_kmeans_job, clusters.bisecting_assign)):
        assigned = own(spark, planted).toPandas().set_index(KEY).cluster_id
        for r in job(spark, planted).collect():
            mine = rows.loc[assigned.index[assigned == r.cluster_id]]
            assert r.rows == len(mine) and r.center == pytest.approx(list(mine[SLOTS].mean()), abs=0.5)
    assigned = clusters.kmeans_assign(spark, planted).toPandas().set_index(KEY).cluster_id
    for r in clusters.cluster_stroke_profile(spark, planted).collect():
        mine = rows.loc[assigned.index[assigned == r.cluster_id]]
        assert (r.rows, r.strokes) == (len(mine), mine.stroke.sum())
        assert (r.stroke_rate, r.mean_glucose) == pytest.approx((mine.stroke.mean(), mine.avg_glucose_level.mean()))
