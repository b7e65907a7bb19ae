"""Many binomial models of the same slots, fitted in common passes.

A round reads the points once for all models: tasks add up the log-loss of each
model with its gradient and curvature, Spark sums them, and the next
coefficients follow from these few numbers.  The rounds are Newton's, so about
ten of them reach the minimum, however many models there are.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabularis.operators.logistic import StoredLogistic

#: A limit that only guards against a fit without end, and the step at which a fit stops.
MAX_ROUNDS = 200
TOLERANCE = 1e-8


@dataclass(frozen=True)
class Run:
    """One model: its penalty, and the groups of points that it learns from."""

    penalty: float
    groups: frozenset[int]


@dataclass
class _Totals:
    """Sums over the points of one run: their number, label, slots and squared slots."""

    rows: float
    ones: float
    mean: np.ndarray
    deviation: np.ndarray  # with divisor rows - 1, as for single rows

    def start(self) -> np.ndarray:
        """Slopes of zero and the log-odds of the label, infinite where all points share one."""
        with np.errstate(divide="ignore"):
            return np.r_[np.zeros(len(self.mean)), np.log(self.ones) - np.log(self.rows - self.ones)]


def _totals(points: DataFrame, slots: Sequence[str], label: str, weight: str, group: str, runs: Sequence[Run]) -> list[_Totals]:
    w, x = F.col(weight).cast("double"), [F.col(s).cast("double") for s in slots]
    found = points.groupBy(group).agg(F.sum(w), F.sum(w * F.col(label)), *[F.sum(w * c) for c in x], *[F.sum(w * c * c) for c in x])
    by_group = {r[0]: np.array(r[1:], float) for r in found.collect()}
    out = []
    for run in runs:
        own = [v for g, v in by_group.items() if g in run.groups]
        if not own:
            raise ValueError("a run has no points to learn from")
        rows, ones, *rest = sum(own)
        sums, squares = np.split(np.array(rest), 2)
        out.append(_Totals(rows, ones, sums / rows, np.sqrt(np.maximum(squares - sums**2 / rows, 0) / max(rows - 1, 1))))
    return out


def _round(points: DataFrame, slots: Sequence[str], label: str, weight: str, group: str,
           runs: dict[int, Run], terms: dict[int, np.ndarray]) -> dict[int, tuple[float, np.ndarray, np.ndarray]]:
    """Log-loss, its falling gradient and its curvature for each run at its ``terms``, slopes first."""
    size, numbers, slots = len(slots) + 1, list(runs), list(slots)
    a, b = np.triu_indices(size)
    at, groups = np.array([terms[k] for k in numbers]), [runs[k].groups for k in numbers]

    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((len(numbers), 1 + size + len(a)))
        for batch in batches:
            every = np.column_stack([batch[slots].to_numpy(float), np.ones(len(batch))])
            for value, rows in batch.groupby(group).indices.items():
                own = [k for k, g in enumerate(groups) if value in g]
                if not own:
                    continue
                x, y, w = every[rows], batch[label].to_numpy(float)[rows, None], batch[weight].to_numpy(float)[rows]
                margin = x @ at[own].T
                p = np.exp(-np.logaddexp(0, -margin))
                total[own, 0] += w @ (np.logaddexp(0, margin) - y * margin)
                total[own, 1 : 1 + size] += ((y - p) * w[:, None]).T @ x
                total[own, 1 + size :] += (p * (1 - p) * w[:, None]).T @ (x[:, a] * x[:, b])
        yield pd.DataFrame({"run": numbers, "sums": list(total)})

    sums = points.select(*slots, label, weight, group).mapInPandas(add, "run int, sums array<double>").select(
        "run", F.posexplode("sums").alias("at", "value")).groupBy("run", "at").agg(F.sum("value").alias("value"))
    total = {k: np.zeros(1 + size + len(a)) for k in numbers}
    for r in sums.collect():
        total[r.run][r["at"]] = r.value
    out = {}
    for k, values in total.items():
        curvature = np.zeros((size, size))
        curvature[a, b] = curvature[b, a] = values[1 + size :]
        out[k] = values[0], values[1 : 1 + size], curvature
    return out


def _fitted(points, slots, label, weight, group, runs: Sequence[Run], totals: list[_Totals],
            penalty: Callable[[int, np.ndarray], float] | None, step: Callable[..., np.ndarray]) -> list[StoredLogistic]:
    """Repeat rounds until no run moves; with a ``penalty``, a step that raises the objective is halved."""
    terms = {k: t.start() for k, t in enumerate(totals)}
    best: dict[int, tuple[float, np.ndarray, np.ndarray]] = {}
    moving = {k: run for k, run in enumerate(runs) if np.isfinite(terms[k][-1])}
    for _ in range(MAX_ROUNDS if moving else 0):
        for k, (loss, gradient, curvature) in _round(points, slots, label, weight, group, moving, terms).items():
            value = loss / totals[k].rows + penalty(k, terms[k]) if penalty else 0.0
            if k in best and value > best[k][0] + 1e-12:
                new = (terms[k] + best[k][1]) / 2
                moved = np.abs(new - best[k][1])
            else:
                new = step(k, terms[k], gradient, curvature)
                moved = np.abs(new - terms[k])
                best[k] = value, terms[k], new
            # What a step changes is judged by the log-odds of a point one deviation from the mean.
            if max(np.max(moved[:-1] * totals[k].deviation, initial=0), abs(
                    (new - terms[k]) @ np.r_[totals[k].mean, 1])) < TOLERANCE:
                del moving[k]
            terms[k] = new
        if not moving:
            break
    return [StoredLogistic(list(slots), [float(v) for v in terms[k][:-1]], float(terms[k][-1])) for k in range(len(runs))]


def fit_elastic_nets(points: DataFrame, slots: Sequence[str], label: str, weight: str, group: str, runs: Sequence[Run],
                     mix: float) -> list[StoredLogistic]:
    """The models that :func:`tabularis.operators.logistic.fit_logistic` fits one by one, ``mix`` being the share of the L1 part.

    ``weight`` names the column with the number of rows that a point stands for,
    ``group`` an integer column by which runs choose their points.  A run whose
    points share one label gets slopes of zero and an infinite intercept.
    """
    totals = _totals(points, slots, label, weight, group, runs)

    def penalty(k: int, terms: np.ndarray) -> float:
        v = terms[:-1] * totals[k].deviation
        return runs[k].penalty * (mix * np.abs(v).sum() + (1 - mix) / 2 * (v @ v))

    def step(k: int, terms: np.ndarray, gradient: np.ndarray, curvature: np.ndarray) -> np.ndarray:
        """The minimum of the objective with its log-loss replaced by the parabola at ``terms``."""
        t, size = totals[k], len(terms)
        used = t.deviation > 0
        scale = np.where(used, 1 / np.where(used, t.deviation, 1), 0)
        # Slots in deviations from their mean: x' = change @ x.
        change = np.diag(np.r_[scale, 1.0])
        change[:-1, -1] = -t.mean * scale
        g, h = change @ gradient / t.rows, change @ curvature @ change.T / t.rows
        now = np.r_[terms[:-1] * t.deviation, terms[-1] + terms[:-1] @ t.mean]
        absolute, squared = np.full(size, runs[k].penalty * mix), np.full(size, runs[k].penalty * (1 - mix))
        absolute[-1] = squared[-1] = 0
        new = _lowest(h, g + h @ now, absolute, squared, now)
        slopes = new[:-1] * scale
        return np.r_[slopes, new[-1] - slopes @ t.mean]

    return _fitted(points, slots, label, weight, group, runs, totals, penalty, step)


def _lowest(h: np.ndarray, c: np.ndarray, absolute: np.ndarray, squared: np.ndarray, start: np.ndarray) -> np.ndarray:
    """Minimum of ``v.h.v / 2 - c.v + absolute.|v| + squared.v^2 / 2``, one coordinate after the other."""
    v = start.copy()
    for _ in range(10_000):
        before = v.copy()
        for j in range(len(v)):
            size = h[j, j] + squared[j]
            pull = c[j] - h[j] @ v + h[j, j] * v[j]
            v[j] = np.sign(pull) * max(abs(pull) - absolute[j], 0) / size if size > 0 else 0.0
        if np.max(np.abs(v - before)) < 1e-13:
            break
    return v


def fit_ridge_glms(points: DataFrame, slots: Sequence[str], label: str, weight: str, group: str,
                   runs: Sequence[Run]) -> list[StoredLogistic]:
    """The fixed points that :func:`tabularis.operators.glm.fit_glm` reaches one by one; columns as in :func:`fit_elastic_nets`."""
    def step(k: int, terms: np.ndarray, gradient: np.ndarray, curvature: np.ndarray) -> np.ndarray:
        ridge = np.full(len(terms), runs[k].penalty * curvature[-1, -1])
        ridge[-1] = 0
        return np.linalg.lstsq(curvature + np.diag(ridge), curvature @ terms + gradient, rcond=None)[0]

    totals = _totals(points, slots, label, weight, group, runs)
    return _fitted(points, slots, label, weight, group, runs, totals, None, step)
