"""Whitening of embedding vectors: directions without correlation and with variance one.

The covariance is summed up on Spark.  What is left is a matrix of the vectors'
size.  Its eigenvectors are found in single precision and then corrected by the
iteration of Ogita and Aishima, which needs matrix products in higher precision
only.  Eigenvalues too close for that correction form clusters, and each cluster
is solved as a small problem of its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabularis.operators.persist import written
from tabularis.sources import read_table

COMPONENTS = 16
#: Vectors are fixed-point numbers with this many steps to one, moved by an offset that keeps them positive.
STEPS_PER_ONE = 64
OFFSET = 1_000_000
#: Corrections converge quadratically, so few are needed.
MOST_CORRECTIONS = 20
#: Eigenvalues below this share of the greatest are rounding errors.
LEAST_SHARE = 1e-12
_LONG = 2**63 - 1


@dataclass(frozen=True)
class Whitening:
    """Count and sums of the fitted vectors, and their covariance's eigenvalues (falling) and unit eigenvectors (columns)."""

    n: int
    sums: np.ndarray
    values: np.ndarray
    vectors: np.ndarray
    trace: float

    def scales(self) -> np.ndarray:
        """Standard deviation of each component; NaN where the vectors do not vary."""
        usable = self.values > LEAST_SHARE * max(self.trace, 0.0)
        return np.sqrt(np.where(usable, self.values, np.nan))


def _rows(column: pa.Array) -> np.ndarray:
    """A list column, all of one length, as a matrix."""
    flat = column.flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(len(column), -1)


def _centred(x: np.ndarray, n: int, sums: np.ndarray) -> np.ndarray:
    """``x - sums / n``; whole parts are subtracted as integers, so that large vectors lose nothing."""
    whole = sums // n
    return (x - whole).astype(float) - (sums - whole * n) / n


def _matrix(sums: DataFrame, size: int) -> np.ndarray:
    """Adds the matrices that tasks sent row by row; only one of ``size`` columns reaches the driver."""
    cells = sums.select("i", F.posexplode("cells").alias("j", "cell")).groupBy("i", "j").agg(F.sum("cell").alias("cell")).collect()
    out = np.zeros((size, size))
    for r in cells:
        out[r.i, r.j] = r.cell
    return out


def _products(points: DataFrame, column: str, n: int, sums: np.ndarray, project: np.ndarray | None = None) -> np.ndarray:
    """Mean of the outer products of the centred vectors, projected first if asked."""
    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0.0
        for batch in batches:
            if batch.num_rows:
                y = _centred(_rows(batch.column(0)), n, sums)
                y = y if project is None else y @ project
                total = total + y.T @ y
        if isinstance(total, np.ndarray):
            yield pa.RecordBatch.from_pydict({"i": list(range(len(total))), "cells": total.tolist()})

    size = len(sums) if project is None else project.shape[1]
    return _matrix(points.select(column).mapInArrow(partial, "i bigint, cells array<double>"), size) / n


def refined_eigenvectors(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues, falling, and unit eigenvectors of a symmetric matrix, corrected from single precision.

    A correction compares X'X with the identity and X'AX with a diagonal, and
    changes each pair of columns by what their two residuals ask for.  Where two
    eigenvalues differ by less than the residuals, the pair is only made
    orthogonal, and the columns of such a cluster are turned by the eigenvectors
    of their own small matrix.
    """
    a = matrix.astype(np.longdouble)
    size = max(float(np.abs(matrix).max(initial=0.0)), np.finfo(float).tiny)
    x = np.linalg.eigh((matrix / size).astype(np.float32))[1].astype(np.longdouble)
    identity = np.eye(len(a), dtype=np.longdouble)
    least, before = np.finfo(float).eps, np.inf
    for _ in range(MOST_CORRECTIONS):
        off, turned = identity - x.T @ x, x.T @ (a @ x)
        # Only a symmetric matrix keeps close columns orthogonal when they are divided by their small gap.
        turned = (turned + turned.T) / 2
        values = np.diag(turned) / (1 - np.diag(off))
        order = np.argsort(values)
        x, off, turned, values = x[:, order], off[np.ix_(order, order)], turned[np.ix_(order, order)], values[order]
        # Norms from above; they only say which eigenvalues count as close.
        rest = np.linalg.norm((turned - np.diag(values)).astype(float)) + size * len(a) * np.linalg.norm(off.astype(float))
        close = 2 * max(rest, least * size)
        gaps = values[None, :] - values[:, None]
        apart = np.abs(gaps) > close
        change = np.where(apart, (turned + values[None, :] * off) / np.where(apart, gaps, 1), off / 2)
        x = x + x @ change
        for part in np.split(np.arange(len(a)), np.flatnonzero(np.diff(values) > close) + 1):
            if len(part) > 1:
                own = x[:, part]
                middle = values[part].mean()
                small = own.T @ (a @ own) - middle * (own.T @ own)
                x[:, part] = own @ np.linalg.eigh(((small + small.T) / 2).astype(float))[1]
        largest = np.abs(change).max(initial=0.0)
        if largest < least or largest > before / 2:
            break
        before = largest
    x = x + x @ (identity - x.T @ x) / 2
    x = x / np.sqrt((x * x).sum(axis=0))
    values = (x * (a @ x)).sum(axis=0)
    order = np.argsort(-values)
    return values[order].astype(float), x[:, order].astype(float)


def fit_whitening(points: DataFrame, column: str) -> Whitening:
    """Fit on a column of equally long arrays of integers without nulls; every row counts.

    Two passes: sums, then products of centred vectors, both partial sums of
    each task.  The table must not be empty.
    """
    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, sums = 0, 0
        for batch in batches:
            if batch.num_rows:
                n, sums = n + batch.num_rows, sums + _rows(batch.column(0)).sum(axis=0)
        if n:
            yield pa.RecordBatch.from_pydict({"n": [n], "sums": [sums.tolist()]})

    parts = points.select(column).mapInArrow(partial, "n bigint, sums array<bigint>")
    totals = parts.select("n", F.posexplode("sums").alias("i", "sum")).groupBy("i").agg(
        F.sum("n").alias("n"), F.sum("sum").alias("sum")).orderBy("i").collect()
    n, sums = totals[0].n, np.array([r["sum"] for r in totals], dtype=np.int64)
    covariance = _products(points, column, n, sums)
    values, vectors = refined_eigenvectors(covariance)
    return Whitening(n, sums, values, vectors, float(np.trace(covariance)))


def whitened(points: DataFrame, key: str, column: str, fit: Whitening, components: int = COMPONENTS) -> DataFrame:
    """``key, component, deviation, whitened`` for each row and each of the first components.

    ``deviation`` is n² times the squared distance from the mean, exact, and null
    if it exceeds 64 bits.  ``whitened`` is null where the vectors do not vary.
    """
    count = min(components, len(fit.sums))
    project = fit.vectors[:, :count] / fit.scales()[:count]
    n, sums = fit.n, fit.sums

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _rows(batch.column(1)) if batch.num_rows else np.zeros((0, len(sums)), dtype=np.int64)
            far = np.abs(_centred(x, n, sums)).max(axis=1, initial=0.0) * n
            fits = far < (_LONG / max(len(sums), 1)) ** 0.5 / 2
            deviation = ((n * (x - sums // n) - sums % n) ** 2).sum(axis=1)
            for i in np.flatnonzero(~fits):
                exact = sum((n * int(v) - int(s)) ** 2 for v, s in zip(x[i], sums))
                fits[i], deviation[i] = exact <= _LONG, min(exact, _LONG)
            scores = (_centred(x, n, sums) @ project).ravel()
            yield pa.RecordBatch.from_arrays([
                pa.array(np.repeat(batch.column(0).to_numpy(zero_copy_only=False), count), pa.int64()),
                pa.array(np.tile(np.arange(1, count + 1, dtype=np.int32), len(x))),
                pa.array(np.repeat(deviation, count), mask=np.repeat(~fits, count)),
                pa.array(scores, mask=np.isnan(scores)),
            ], names=["key", "component", "deviation", "whitened"])

    rows = points.select(F.col(key).cast("bigint"), column).mapInArrow(
        apply, "key bigint, component int, deviation bigint, whitened double")
    return rows.withColumnRenamed("key", key)


def identity_error(points: DataFrame, column: str, fit: Whitening, components: int = COMPONENTS) -> float:
    """Greatest difference of the whitened vectors' covariance from the identity, over ``points``."""
    scales = fit.scales()[:components]
    project = (fit.vectors[:, :components] / scales)[:, ~np.isnan(scales)]
    if not project.shape[1]:
        return 0.0
    return float(np.abs(_products(points, column, fit.n, fit.sums, project) - np.eye(project.shape[1])).max())


def usable_vectors(rows: DataFrame, column: str) -> DataFrame:
    """Rows whose vector is neither null nor holds nulls or non-finite entries.

    Vectors must have one length: those of another length than most rows have
    are left out too, and so are empty ones.  On a tie the longer ones stay.
    """
    value = F.col(column)
    finite = F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = rows.where(value.isNotNull() & (F.size(value) > 0) & F.coalesce(finite, F.lit(False)))
    usual = rows.groupBy(F.size(value).alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    return rows.where(F.size(value) == (usual.size if usual else 0))


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The first components of every usable embedding, fitted on its different vectors.

    A vector that many rows share counts once in the fit.  Without any usable
    row the result is empty.
    """
    rows = usable_vectors(read_table(spark, folder, "embeddings", ["vec_id", "embedding"]), "embedding")
    fixed = F.transform("embedding", lambda c: F.floor(F.lit(STEPS_PER_ONE) * c.cast("double")) + OFFSET)
    points = written(rows.select("vec_id", fixed.alias("x")), "fixed-point")
    different = written(points.select("x").distinct(), "different-vectors")
    if different.isEmpty():
        return spark.createDataFrame([], "vec_id bigint, component int, n bigint, deviation bigint, "
                                         "whitened double, explained double, identity_error double")
    fit = fit_whitening(different, "x")
    shares = F.array(*(F.lit(float(v / fit.trace) if fit.trace else None).cast("double") for v in fit.values[:COMPONENTS]))
    return whitened(points, "vec_id", "x", fit).select(
        "vec_id", "component", F.lit(fit.n).cast("bigint").alias("n"), "deviation", "whitened",
        F.get(shares, F.col("component") - 1).alias("explained"),
        F.lit(identity_error(different, "x", fit)).alias("identity_error"))
