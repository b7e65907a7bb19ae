"""Survival, change points and CSV files on small examples; texts are made up for the tests."""

import math
import random
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from tabularis.operators.changepoints import TIE, _deviance, steady_periods
from tabularis.operators.profiles import frequent_profiles
from tabularis.operators.survival import event_free_share
from tabularis.plans import patients
from tabularis.sources.delimited import read_csv_infer, write_csv
from tests.conftest import duck, folder


def test_share_without_event(spark):
    times = spark.createDataFrame([(1, True), (2, True), (2, False), (3, False)], "day int, event boolean")
    got = [tuple(r) for r in event_free_share(times, "day", "event").orderBy("day").collect()]
    assert got == [(1, 4, 1, 0.75), (2, 3, 1, 0.5)]
    assert event_free_share(times.where("false"), "day", "event").count() == 0


def test_periods_are_the_cheapest_of_all(spark):
    rng = random.Random(7)
    for _ in range(150):
        m = rng.randrange(1, 9)
        rows = [rng.randrange(1, 60) for _ in range(m)]
        hits = [sum(rng.random() < (0.1 if k < m / 2 else 0.6) for _ in range(n)) for k, n in enumerate(rows)]
        found = []
        for k in range(m):
            for cuts in combinations(range(1, m), k):
                edges = [0, *cuts, m]
                cost = 2 * math.log(m) * k + sum(_deviance(sum(rows[a:b]), sum(hits[a:b])) for a, b in zip(edges, edges[1:]))
                found.append((cost, k, cuts))
        least = min(found)[0]
        _, cuts = min(f[1:] for f in found if f[0] <= least + TIE)
        assert [a for a, _ in steady_periods(rows, hits)] == [0, *cuts]


def test_profiles_match_a_direct_count(spark):
    rng = random.Random(8)
    rows = [(rng.choice("aab"), rng.choice(["x", "y", f"rare{k}"]), rng.randrange(2)) for k in range(200)]
    got = {tuple(r)[:3]: r.rows for r in frequent_profiles(
        spark.createDataFrame(rows, "p string, q string, r int"), ["p", "q", "r"], 10, {}).collect()}
    want = {}
    for k in range(1, 4):
        for chosen in combinations(range(3), k):
            for row in rows:
                key = tuple(v if i in chosen else None for i, v in enumerate(row))
                want[key] = want.get(key, 0) + 1
    assert got == {k: n for k, n in want.items() if n >= 20}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_distinct_patients_are_close(spark, scale):
    got = {tuple(r)[:3]: r[3] for r in patients.patients_by_period(spark, folder(scale)).collect()}
    want = {tuple(r)[:3]: r[3] for r in duck(folder(scale)).execute(patients.PATIENTS_BY_PERIOD_SQL).fetchall()}
    assert got.keys() == want.keys()
    assert all(abs(got[k] - n) <= max(1, 0.05 * n) for k, n in want.items())


def test_sketches_count_returning_patients_once(spark):
    visits = spark.range(40000).select(F.lit(1).alias("site_id"), F.expr("make_date(2024, 1 + id % 12, 1)").alias("month"),
                                       (F.col("id") % 10007).cast("string").alias("patient"))
    sketches = visits.groupBy("site_id", "month").agg(F.hll_sketch_agg("patient", patients.SKETCH_SIZE).alias("sketch"))
    year = patients.distinct_patients(sketches).where("period = 'year'").collect()
    assert [r.patients for r in year] == [pytest.approx(10007, rel=0.05)]


def test_csv_values_survive(spark, tmp_path):
    texts = ["a\\", " x\r\ny\n\"q\",, ", None, "", "\\N", "\r", "\\", "\\NN", "NULL", "#c", "é\t", '"', "\\N\n", "01", "NaN"]
    df = spark.createDataFrame([(k, t, k / 3) for k, t in enumerate(texts)], "k bigint, t string, v double")
    for _ in range(2):  # a repeated run replaces the files
        marker = write_csv(df, f"{tmp_path}/csv")
    back = read_csv_infer(spark, f"{tmp_path}/csv", marker, df.select("t").schema)
    assert [t for _, t in back.dtypes] == ["int", "string", "double"]
    assert sorted(map(tuple, back.collect())) == [tuple(r) for r in df.collect()]
