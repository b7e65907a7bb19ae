"""Whitening against numpy's double-precision solver and exact integer sums."""

import numpy as np
import pytest

from tabularis.llm.whitening import refined_eigenvectors, whitened_embeddings


def rotated(values, seed=0):
    q = np.linalg.qr(np.random.default_rng(seed).normal(size=(len(values), len(values))))[0]
    return q @ np.diag(values) @ q.T, q


@pytest.mark.parametrize("values", [
    np.arange(1.0, 41.0),
    np.r_[5.0, 5.0 + 1e-9, 5.0 + 2e-9, np.arange(10.0, 40.0)],  # closer than single precision can tell
    np.r_[2.0, 2.0, 2.0, 7.0, 7.0, 9.0],
    np.r_[1e-6, 1e-3, 1.0, 1e3],
    np.zeros(4),
])
def test_eigenvectors_reach_double_precision(values):
    a, _ = rotated(values)
    found, x = refined_eigenvectors((a + a.T) / 2)
    size = max(values.max(), 1e-300)
    assert np.allclose(x.T @ x, np.eye(len(values)), atol=1e-14)
    assert np.abs(a @ x - x * found).max() <= 1e-14 * size
    assert np.allclose(found, np.sort(values)[::-1], rtol=0, atol=1e-14 * size)


def table(spark, tmp_path, rows):
    spark.createDataFrame(rows, "vec_id bigint, embedding array<float>, label int").write.parquet(f"{tmp_path}/embeddings.parquet")
    return whitened_embeddings(spark, str(tmp_path))


def test_rows_equal_a_plain_calculation(spark, tmp_path):
    draw = np.random.default_rng(5)
    vectors = (draw.normal(size=(300, 20)) * np.linspace(0.2, 3, 20)).astype(np.float32).tolist()
    vectors += vectors[:1] * 200
    odd = [None, [None] * 20, [float("nan")] * 20, [float("inf")] * 20, [], [1.0] * 3]
    got = table(spark, tmp_path, list(zip(range(506), vectors + odd, [None] * 506))).toPandas()
    x = np.floor(64 * np.array(vectors[:500], dtype=np.float32).astype(float)).astype(int) + 1_000_000
    fit = np.unique(x, axis=0)
    assert len(got) == 500 * 16 and (got.n == len(fit)).all()
    v = np.cov(fit.T, bias=True)
    e, q = np.linalg.eigh(v)
    want = (x - fit.mean(axis=0)) @ q[:, ::-1][:, :16] / np.sqrt(e[::-1][:16])
    have = got.pivot(index="vec_id", columns="component", values="whitened").to_numpy()
    assert np.allclose(np.abs(have), np.abs(want), atol=1e-8)
    deviations = got[got.component == 1].sort_values("vec_id").deviation.tolist()
    sums = fit.sum(axis=0)
    assert deviations == [int(((len(fit) * r - sums) ** 2).sum()) for r in x]
    explained = got[got.vec_id == 0].sort_values("component").explained
    assert np.allclose(explained, e[::-1][:16] / np.trace(v), rtol=1e-9) and got.identity_error.max() < 1e-9


def test_tables_without_variation(spark, tmp_path):
    same = table(spark, tmp_path / "same", [(i, [0.5, 0.25], 1) for i in range(3)]).collect()
    assert len(same) == 6 and {(r.n, r.deviation, r.whitened) for r in same} == {(1, 0, None)}
    assert table(spark, tmp_path / "empty", []).count() == 0
