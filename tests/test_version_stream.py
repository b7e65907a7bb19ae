"""The stream of screening deliveries against the batch merge."""

import datetime as dt

from tabularis.operators.persist import SideOutputs
from tabularis.operators.versions import upsert_versions
from tabularis.streaming.versions import _merged, current_versions, start_version_stream

SCHEMA = "record_id bigint, received_at timestamp_ntz, value string"


def test_batches_hold_no_state_and_give_the_merged_table(spark, tmp_path):
    day = lambda n: dt.datetime(2025, 1, n)
    batches = [
        [(1, day(1), "a"), (1, day(1), "a"), (2, day(5), "b")],
        [(1, day(3), "c"), (2, day(2), "older"), (3, day(4), None)],
        [(1, day(1), "a"), (3, day(4), None), (3, day(6), "d")],
        [(4, day(7), "e"), (2, day(2), "older")],
    ]
    for rows in batches:
        spark.createDataFrame(rows, SCHEMA).write.mode("append").parquet(f"{tmp_path}/source")
        query = start_version_stream(spark, f"{tmp_path}/source", spark.createDataFrame([], SCHEMA).schema,
                                     f"{tmp_path}/out", f"{tmp_path}/checkpoint", snapshot_every=2)
        assert not query.lastProgress["stateOperators"]
    got = current_versions(spark, f"{tmp_path}/out", snapshot_every=2)
    every = spark.createDataFrame([r for rows in batches for r in rows], SCHEMA)
    want = upsert_versions(every, "record_id", "received_at", SideOutputs(spark, f"{tmp_path}/merged", "versions"))
    assert got.columns == want.columns
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect())) == [
        (1, day(3), "c", 2), (2, day(5), "b", 2), (3, day(6), "d", 2), (4, day(7), "e", 1)]


def test_batches_are_merged_with_one_sort(spark, tmp_path):
    day = lambda n: dt.datetime(2025, 1, n)
    batches = [[(None, day(1), "x"), (1, day(2), None), (1, day(2), None)], [(None, day(2), "y"), (1, day(1), "older"), (2, day(1), "")],
               [(1, day(2), None)], [(2, day(3), "b")]]
    for rows in batches:
        spark.createDataFrame(rows, SCHEMA).write.mode("append").parquet(f"{tmp_path}/source")
        start_version_stream(spark, f"{tmp_path}/source", spark.createDataFrame([], SCHEMA).schema,
                             f"{tmp_path}/out", f"{tmp_path}/checkpoint", snapshot_every=2)
    merged = _merged(spark, f"{tmp_path}/out", "record_id", "received_at", 2, None)
    plan = merged._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1 and plan.count("Sort ") == 1
    assert sorted(map(tuple, merged.collect()), key=repr) == [(1, day(2), None), (2, day(3), "b"), (None, day(2), "y")]
    current = current_versions(spark, f"{tmp_path}/out", snapshot_every=2)
    assert sorted(map(tuple, current.collect())) == [(1, day(2), None, 2), (2, day(3), "b", 2)]
