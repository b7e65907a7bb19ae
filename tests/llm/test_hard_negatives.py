"""Hard negatives against a comparison of every anchor with every row."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tabularis.llm.hard_negatives import hard_negatives, mined_embeddings, scan


def plain(rows, is_anchor):
    """All results, anchor by anchor."""
    out = []
    for i, label, v in rows:
        if not is_anchor(i):
            continue
        score = {j: int(np.dot(v, w)) for j, _, w in rows}
        order = sorted(rows, key=lambda r: (-score[r[0]], r[0]))
        for p in [r[0] for r in order if r[1] == label and r[0] != i][:5]:
            inside = [r[0] for r in order if r[1] != label and 80 * score[p] <= 100 * score[r[0]] <= 100 * score[p]][:5]
            out += [(i, p, k, n, score[p], score[n]) for k, n in enumerate(inside, 1)]
    return sorted(out)


def test_equals_plain_search_with_ties_and_several_blocks(spark):
    draw = np.random.default_rng(2)
    rows = [(i, int(draw.integers(4)), draw.integers(-4, 6, 12).tolist()) for i in range(900)]
    rows += [(i, i % 2, [10**9] + [0] * 11) for i in range(900, 904)]  # too large for exact doubles
    table = spark.createDataFrame(rows, "id bigint, label int, vector array<bigint>").repartition(5)
    got = hard_negatives(table, F.col("id") % 30 == 0).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
    want = plain(rows, lambda i: i % 30 == 0)
    assert len(want) > 500 and sorted(map(tuple, got.collect())) == want


def test_scan_drops_vectors_before_it_has_read_them():
    anchor, columns = np.array([100, 1, 0, 0, 0, 0, 1, 1]), np.ones((8, 50), dtype=np.int64)
    columns[0] = np.arange(50)
    seen = []

    def stays(low, high):
        seen.append(len(low))
        return high >= np.partition(low, -3)[-3]

    found, scores = scan(anchor, columns, np.stack([columns.min(axis=1), columns.max(axis=1)]), np.arange(50), stays)
    assert found.tolist() == [47, 48, 49] and scores.tolist() == [4703, 4803, 4903] and seen == [50, 3]


@pytest.mark.parametrize("rows", [
    [], [(100, [1.0, 0.0], 1)], [(0, None, 1), (100, [1.0, None], 1), (200, [float("nan"), 1.0], 1), (300, [1.0, 0.0], None)]])
def test_tables_without_pairs(spark, tmp_path, rows):
    spark.createDataFrame(rows, "vec_id bigint, embedding array<float>, label int").write.parquet(f"{tmp_path}/embeddings.parquet")
    assert mined_embeddings(spark, str(tmp_path)).count() == 0


def test_repeated_rows_count_once(spark):
    rows = [(0, 1, [1, 1]), (1, 1, [2, 2]), (2, 0, [2, 2])] * 2 + [(None, 0, [2, 2]), (3, None, [2, 2]), (4, 0, None)]
    got = hard_negatives(spark.createDataFrame(rows, "id bigint, label int, vector array<bigint>"), F.col("id") == 0)
    assert [(r.positive_id, r.negative_id, r["rank"]) for r in got.collect()] == [(1, 2, 1)]
