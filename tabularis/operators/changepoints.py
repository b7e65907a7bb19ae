"""Cutting a series of yes/no counts into periods of a steady rate."""

from __future__ import annotations

import math
from collections.abc import Sequence

#: Costs closer than this count as equal.
TIE = 1e-9


def _deviance(rows: int, hits: int) -> float:
    """-2 log-likelihood of ``hits`` out of ``rows`` at their own rate."""
    return -2 * sum(k * math.log(k / rows) for k in (hits, rows - hits) if k)


def steady_periods(rows: Sequence[int], hits: Sequence[int]) -> list[tuple[int, int]]:
    """``(first, last)`` positions of the periods with the least total cost.

    A period costs its deviance and each cut 2 ln(number of positions).  All cuts
    are searched: the best periods up to a position extend the best ones up to
    some earlier position.  Equal costs go to fewer cuts, then to earlier ones.
    """
    penalty = 2 * math.log(len(rows))
    best: list[tuple[float, tuple[int, ...]]] = [(-penalty, ())]
    for end in range(1, len(rows) + 1):
        n = k = 0
        found = None
        for start in range(end - 1, -1, -1):
            n, k = n + rows[start], k + hits[start]
            cost, starts = best[start]
            cost, starts = cost + penalty + _deviance(n, k), (*starts, start)
            if found is None or cost < found[0] - TIE or (
                    cost <= found[0] + TIE and (len(starts), starts) < (len(found[1]), found[1])):
                found = cost, starts
        best.append(found)
    starts = best[-1][1]
    return list(zip(starts, [s - 1 for s in starts[1:]] + [len(rows) - 1]))
