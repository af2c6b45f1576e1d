"""Groups of a small weighted graph that have more links inside than chance would give."""

from __future__ import annotations

import numpy as np

# Gains in modularity below this don't count.
LEAST_GAIN = 1e-9


def communities(weights: np.ndarray) -> np.ndarray:
    """A group number for each node of a graph, given its symmetric matrix of link weights.

    Starting with single nodes, the two groups whose union raises modularity most are merged
    as long as that raises it; then single nodes change groups as long as that raises it.
    Equal gains go to the first nodes, so the order of the nodes decides alone. Nodes
    without links stay alone.
    """
    n, total = len(weights), weights.sum()
    group = np.arange(n)
    if total == 0:
        return group
    between = weights / total  # both directions of a link together hold its share
    degree = between.sum(axis=1)
    linked, share = between.copy(), degree.copy()
    while True:
        gain = 2 * (linked - np.outer(share, share))
        gain[linked == 0] = 0  # groups without a link never gain
        np.fill_diagonal(gain, 0)
        a, b = sorted(divmod(int(gain.argmax()), n))
        if gain[a, b] <= LEAST_GAIN:
            break
        group[group == b] = a
        linked[a] += linked[b]
        linked[:, a] += linked[:, b]
        linked[b], linked[:, b] = 0, 0
        share[a], share[b] = share[a] + share[b], 0
    moved = True
    while moved:
        moved = False
        for node in np.flatnonzero(degree):
            links = np.bincount(group, between[node], minlength=n)
            links[group[node]] -= between[node, node]
            others = np.bincount(group, degree, minlength=n)
            others[group[node]] -= degree[node]
            # An unused number stands for a group of its own.
            worth = 2 * (links - degree[node] * others)
            best = int(worth.argmax())
            if worth[best] > worth[group[node]] + LEAST_GAIN:
                group[node], moved = best, True
    return group
