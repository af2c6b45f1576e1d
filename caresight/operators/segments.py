"""The cheapest cut of a short series into segments of nearly constant level."""

from __future__ import annotations

import numpy as np

# Costs that differ by less count as equal.
TOLERANCE = 1e-9


def _spreads(values: np.ndarray, shortest: int) -> np.ndarray:
    """The summed squared distance from its mean of each stretch [i, j); infinite if too short."""
    n = len(values)
    centred = values - values.mean()
    sums = np.concatenate([[0], np.cumsum(centred)])
    squares = np.concatenate([[0], np.cumsum(centred**2)])
    start, end = np.meshgrid(np.arange(n + 1), np.arange(n + 1), indexing="ij")
    length = np.maximum(end - start, 1)
    spread = squares[end] - squares[start] - (sums[end] - sums[start]) ** 2 / length
    return np.where(end - start >= shortest, np.maximum(spread, 0), np.inf)


def level_segments(values: np.ndarray, shortest: int, penalty: float) -> list[tuple[int, int]]:
    """Cuts ``values`` into stretches [start, end) of at least ``shortest`` values.

    The cut has the least summed squared distance from each stretch's mean plus ``penalty``
    for each stretch. Of equal cuts, that with fewer stretches wins, then that with the
    earliest first break, then the next. A series too short for two stretches stays whole.
    """
    n = len(values)
    if n < 2 * shortest:
        return [(0, n)]
    price = _spreads(np.asarray(values, dtype=float), shortest) + penalty
    # rest[k][i]: the least cost of cutting the series from i on into k stretches.
    rest = [np.where(np.arange(n + 1) == n, 0.0, np.inf)]
    for _ in range(n // shortest):
        rest.append((price + rest[-1]).min(axis=1))
    limit = min(costs[0] for costs in rest) + TOLERANCE
    left = next(k for k, costs in enumerate(rest) if costs[0] <= limit)
    found, start, spent = [], 0, 0.0
    while left:
        left -= 1
        end = int(np.argmax(spent + price[start] + rest[left] <= limit))
        found.append((start, end))
        spent += price[start, end]
        start = end
    return found
