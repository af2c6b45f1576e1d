"""Level shifts and patient networks against searches through all solutions, and planted ones."""

from __future__ import annotations

import random
from itertools import combinations
from math import log

import numpy as np
import pytest

from caresight.operators.communities import communities
from caresight.operators.segments import level_segments
from caresight.plans import networks
from conftest import make_tables


def _all_cuts(n: int, shortest: int):
    places = range(shortest, n - shortest + 1)
    for k in range(n // shortest):
        for breaks in combinations(places, k):
            edges = [0, *breaks, n]
            if all(b - a >= shortest for a, b in zip(edges, edges[1:])):
                yield list(zip(edges, edges[1:]))


@pytest.mark.parametrize("seed", range(6))
def test_cuts_equal_a_search(seed):
    rng = np.random.default_rng(seed)
    values = rng.normal(size=17) + np.repeat(rng.normal(size=17 // 5 + 1) * 3, 5)[:17]
    values = np.round(values, 1) if seed % 2 else np.round(values)
    cost = lambda cut: sum(((values[a:b] - values[a:b].mean()) ** 2).sum() + 2.5 for a, b in cut)
    cuts = list(_all_cuts(17, 3))
    least = min(map(cost, cuts))
    expected = min((c for c in cuts if cost(c) <= least + 1e-9), key=lambda c: (len(c), c))
    assert level_segments(values, 3, 2.5) == expected


def test_constant_and_short_series_stay_whole():
    assert level_segments(np.full(40, 0.1), 6, 0.0) == [(0, 40)]
    assert level_segments(np.array([0, 0, 0, 9, 9, 9, 9.0]), 4, 0.0) == [(0, 7)]


def test_a_new_ward_is_found(spark):
    # Made-up facts: Hospital A has 50 of 100 admissions, and 70 from the 13th month on.
    months = [f"{y}-{m:02d}" for y in (2021, 2022) for m in range(1, 13)]
    noise = [1, -1, 0, 2, -2, 0]
    facts = []
    for i, month in enumerate(months):
        a = (50 if i < 12 else 70) + noise[i % 6]
        facts += [(month, 1, 1, "Hospital A", a, 1, 1, 0), (month, 1, 1, "Hospital B", 100 - a, 1, 1, 0)]
    facts += [("2021-13", 1, 1, "Hospital A", 900, 1, 1, 0), ("2023-01", 1, 1, "Hospital D", None, 1, 1, 0)]
    found = networks.hospital_level_shifts(make_tables(spark, facts=facts)).collect()
    assert sorted((r.hospital, r.first_period, r.last_period, round(r.mean_share, 6)) for r in found) == [
        ("Hospital A", "2021-01", "2021-12", 0.5), ("Hospital A", "2022-01", "2022-12", 0.7),
        ("Hospital B", "2021-01", "2021-12", 0.5), ("Hospital B", "2022-01", "2022-12", 0.3),
        ("Hospital D", "2021-01", "2022-12", 0.0),
    ]
    assert log(len(months)) > 1
    assert networks.hospital_level_shifts(make_tables(spark, facts=[])).count() == 0


def _modularity(weights: np.ndarray, group) -> float:
    total, degree = weights.sum() / 2, weights.sum(axis=1)
    inside = lambda g: weights[np.ix_(group == g, group == g)].sum() / 2
    return sum(inside(g) / total - (degree[group == g].sum() / (2 * total)) ** 2 for g in set(group.tolist()))


@pytest.mark.parametrize("seed", range(5))
def test_no_single_move_improves_the_groups(seed):
    rng = np.random.default_rng(seed)
    weights = np.triu(rng.integers(0, 9, (14, 14)) * (rng.random((14, 14)) < 0.35), 1).astype(float)
    weights[3, :] = weights[:, 3] = 0
    weights += weights.T
    group = communities(weights)
    reached = _modularity(weights, group)
    greedy = np.arange(14)
    while True:
        tries = [np.where(greedy == b, a, greedy) for a, b in combinations(sorted(set(greedy.tolist())), 2)]
        best = max(tries, key=lambda g: _modularity(weights, g))
        if _modularity(weights, best) <= _modularity(weights, greedy) + 1e-12:
            break
        greedy = best
    assert reached >= _modularity(weights, greedy) - 1e-9
    for node in range(14):
        for target in range(15):
            moved = group.copy()
            moved[node] = target if target < 14 else 99
            assert _modularity(weights, moved) <= reached + 1e-9
    assert (group == group[3]).sum() == 1


def test_planted_networks_are_found_in_any_row_order(spark):
    # Made-up hospitals in two networks, with a few patients who cross over.
    names = [f"H{i}" for i in range(9)]
    rng = random.Random(2)
    visits = [(p, names[h]) for p in range(300) for h in rng.sample(range(4) if p % 2 else range(4, 8), 2)]
    visits += [(1, "H5"), (2, "H0"), (999, "H8"), (999, "H8"), (None, "H0"), (5, "Unknown")]
    expected = {**dict.fromkeys(names[:4], "H0"), **dict.fromkeys(names[4:8], "H4"), "H8": "H8"}
    for _ in range(2):
        rng.shuffle(visits)
        t = make_tables(spark, facts=[("2023-01", p, 1, h, 0, 0, 0, 0) for p, h in visits], hospitals=[(n, "Norte") for n in names])
        assert dict(map(tuple, networks.hospital_patient_networks(t).collect())) == expected
