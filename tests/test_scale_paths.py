"""Behaviour that must not change with the size of the data or the session's settings."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tabularis.functions.casts import text_to_int
from tabularis.operators import curves
from tabularis.operators.clustering import centers, fit_kmeans
from tabularis.operators.features import CATEGORY, FeatureSpec, Slot, fit_features, with_vector
from tabularis.operators import persist
from tabularis.operators.persist import checkpoint_folder
from tabularis.operators.versions import latest_rows
from tabularis.plans.clusters import _squared_error
from tabularis.plans.points import modelling_points
from tabularis.plans.quality import screening_quality_report
from tabularis.plans.screening import prepare, quarantined_screenings
from tests.conftest import folder


def test_thinned_roc_keeps_jumps_of_heavy_scores(spark):
    rows = [(2.0 + k / 5000, 1) for k in range(1500)] + [(k / 5000, 0) for k in range(1500)]
    rows += [(1.5, 1)] * 40000 + [(1.4, 0)] * 40000
    counts = curves.cumulative_counts(spark.createDataFrame(rows, "score double, label int").repartition(3), "score", "label")
    points = sorted(curves.binned_roc(counts).collect(), key=lambda r: r.point_no)
    assert [r.point_no for r in points] == list(range(len(points))) and len(points) <= 1002
    area = sum((b.fpr - a.fpr) * (a.tpr + b.tpr) / 2 for a, b in zip(points, points[1:]))
    assert area == pytest.approx(curves.roc_auc(counts).first()["auc"], abs=1e-3)


def test_many_categories_use_the_same_path(spark):
    spec = FeatureSpec("id", (Slot("code", "name", CATEGORY),))
    rows = spark.range(12000).selectExpr("id", "concat('v', lpad(id, 6, '0')) AS name")
    fitted = fit_features(rows, spec)
    checked, unseen = fitted.unseen_category(spark.createDataFrame([(1, "v000007"), (2, "new")], "id bigint, name string"))
    known = checked.withColumn("unseen", unseen)
    assert {(r.id, r.unseen) for r in known.collect()} == {(1, None), (2, "name")}
    assert [(r.id, r.code) for r in fitted.transform(known.where("unseen IS NULL")).collect()] == [(1, 7)]


def test_error_is_measured_to_the_final_centres(spark):
    data = [(k, [float(k % 17), float(k * k % 29)]) for k in range(300)]
    points = with_vector(spark.createDataFrame(data, "id int, features array<double>"))
    model = fit_kmeans(points, "features_vec", k=5, max_iter=2)
    direct = sum(min(sum((a - b) ** 2 for a, b in zip(p, c)) for c in centers(model)) for _, p in data)
    assert _squared_error(points, model) == pytest.approx(direct, rel=1e-12)


def test_latest_row_of_each_key(spark):
    day = lambda n: dt.datetime(2025, 1, n)
    rows = spark.createDataFrame([(1, day(1), "a"), (1, day(2), None), (1, day(2), None), (2, day(1), "b")],
                                 "key int, at timestamp, value string")
    assert {tuple(r) for r in latest_rows(rows, "key", "at").collect()} == {(1, day(2), None), (2, day(1), "b")}


def test_cluster_without_a_shared_folder_is_an_error():
    class Context:
        master = "spark://host:7077"
        getCheckpointDir = staticmethod(lambda: None)

    class Session:
        sparkContext = Context()
        conf = {}

    with pytest.raises(RuntimeError):
        checkpoint_folder(Session())


def test_failed_records_keep_their_latest_delivery(spark, tmp_path):
    """A corrected record is not listed; one that fails again is listed once, with the columns of its last delivery."""
    first = spark.read.parquet(f"{folder('sf0.001')}/screenings.parquet").dropDuplicates(["record_id"]).limit(1)
    made = [(1, 1, None, "a"), (1, 2, "Male", "b"), (2, 1, "Male", "c"), (2, 3, None, "d"), (2, 3, None, "d")]
    changes = spark.createDataFrame(made, "k bigint, day int, g string, n string")
    rows = first.crossJoin(changes).withColumns({
        "record_id": F.col("k"), "received_at": F.expr("make_timestamp_ntz(2025, 1, day, 0, 0, 0)"),
        "gender": F.col("g"), "notes": F.col("n")}).select(*first.columns)
    rows.write.parquet(f"{tmp_path}/screenings.parquet")
    assert [(r.record_id, r.notes, r.reason) for r in quarantined_screenings(spark, str(tmp_path)).collect()] == [(2, "d", "gender")]


@pytest.mark.parametrize("job", ["report", "points"])
def test_partitions_grow_with_the_table(spark, monkeypatch, job):
    """A large table is dealt out to more tasks than the session asks for, and the setting is as before afterwards."""
    name, seen = "spark.sql.shuffle.partitions", []
    before, write = spark.conf.get(name), persist.written
    monkeypatch.setattr(persist, "ROWS_PER_TASK", 50)
    for module in ("quality", "points"):
        monkeypatch.setattr(f"tabularis.plans.{module}.written", lambda *a: seen.append(int(spark.conf.get(name))) or write(*a))
    if job == "report":
        screening_quality_report(spark, folder("sf0.001")).collect()
    else:
        with modelling_points(spark, folder("sf0.001")):
            pass
    rows = spark.read.parquet(f"{folder('sf0.001')}/screenings.parquet").count()
    assert seen and min(seen) >= rows // 50 and spark.conf.get(name) == before


@pytest.mark.parametrize("size", ["sf0.001", "odd"])
def test_points_are_the_prepared_rows(spark, size):
    """The merge over columns of fixed width gives the same rows and codes as the one over whole deliveries."""
    whole = prepare(spark, folder(size))
    with modelling_points(spark, folder(size), keep_rows=False) as pts:
        rows = pts.table.select(*whole.prepared.columns)
        assert rows.exceptAll(whole.prepared).isEmpty() and whole.prepared.exceptAll(rows).isEmpty()
        assert pts.fitted.codes.exceptAll(whole.fitted.codes).isEmpty() and pts.fitted.fills == whole.fitted.fills


def test_round_of_a_fit_reads_small_parts(spark, monkeypatch):
    """Many rows in few partitions are dealt to more tasks; a small table stays as it is."""
    rows = spark.range(0, 1000, 1, 2)
    assert persist.in_small_parts(rows) is rows
    monkeypatch.setattr(persist, "ROWS_PER_ROUND", 100)
    sizes = [r["count"] for r in persist.in_small_parts(rows).groupBy(F.spark_partition_id()).count().collect()]
    assert sum(sizes) == 1000 and max(sizes) <= 110


def test_text_is_matched_once(spark):
    """The plan names the pattern once, so a long text is not searched again for each bound of the integer range."""
    plan = spark.range(1).select(text_to_int(F.col("id").cast("string")).alias("n"))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.upper().count("RLIKE") == 1
