"""Lasting changes in the level of a series, by the cheapest division into segments."""

from __future__ import annotations

import numpy as np

#: Weeks of a segment at least, and how much a further segment must save.
SHORTEST, PENALTY = 8, 1.5
_SAME = 1e-9


def segment_starts(x: np.ndarray, shortest: int = SHORTEST, penalty: float = PENALTY) -> list[int]:
    """Where the segments begin that explain ``x`` at the least cost.

    A division costs the squared differences from the segments' means, and for each segment ``penalty`` times ln(n)
    times the mean squared change from one value to the next. Of equally cheap divisions, that with fewer segments
    wins, then that with earlier starts. Found by dynamic programming over the segments' ends.
    """
    n = len(x)
    if n < 2 * shortest:
        return [0]
    each = penalty * np.log(n) * np.mean(np.diff(x) ** 2)
    sums, squares = (np.concatenate(([0.0], np.cumsum(v))) for v in (x, x * x))
    cost, starts = np.full(n + 1, np.inf), [()] * (n + 1)
    cost[0] = 0
    for end in range(shortest, n + 1):
        begin = np.arange(end - shortest + 1)
        total = cost[begin] + squares[end] - squares[begin] - (sums[end] - sums[begin]) ** 2 / (end - begin) + each
        cheapest = np.flatnonzero(total <= total.min() + _SAME)
        best = min(cheapest.tolist(), key=lambda b: (len(starts[b]), (*starts[b], b)))
        cost[end], starts[end] = total[best], (*starts[best], best)
    return list(starts[n])
