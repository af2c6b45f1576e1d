"""How the filters of a corpus interact: what each removes in every order they can run in.

Every document gets a mask of the filters it fails, and documents are counted by mask.
From those few cells follow the documents that any set of filters leaves, and differences
between two sets are what one more filter removes. So all orders are known from one pass
over the documents, without running any order.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import permutations
from math import factorial

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caresight.llm.common import settled, unused_name

# All orders are listed, so their number is the limit: 7 filters have 5,040.
MOST_FILTERS = 7


def repeated(docs: DataFrame, key: str, text: str, name: str) -> DataFrame:
    """Adds ``name``: whether a row with a smaller ``key`` has the same ``text``.

    NULL and empty texts are the same. A row without a key is no copy, and no row is a copy
    of it. Copies of one text meet only as one number a task, however many there are.
    """
    raw = F.coalesce(F.col(text), F.lit(""))
    # Two hashes with different seeds stand for a text: 128 bits, so that it isn't shuffled.
    digest = {unused_name(docs, "hash_a"): F.xxhash64(raw), unused_name(docs, "hash_b"): F.xxhash64(F.lit(1), raw)}
    hashed = settled(docs.withColumns(digest).drop(text))
    firsts = hashed.groupBy(*digest).agg(F.min(key).alias(key)).where(F.col(key).isNotNull())
    found = firsts.withColumn(name, F.lit(False))
    # A text's smallest key joins that text's rows only, so no key of the join is a hot one.
    joined = hashed.join(found, [*digest, key], "left")
    return joined.withColumn(name, F.coalesce(name, F.col(key).isNotNull())).drop(*digest)


def cells(docs: DataFrame, part: str, failed: Sequence[str], marked: Sequence[str]) -> DataFrame:
    """Documents by ``part`` and mask: bit i of ``mask`` is set if they fail filter i.

    ``failed`` and ``marked`` name boolean columns (NULL counts as false); ``n`` counts all
    documents of a cell, and each marked column those for which it is true.
    """
    mask = sum((F.when(F.col(c), F.lit(1 << i)).otherwise(0) for i, c in enumerate(failed)), F.lit(0))
    counts = [F.count_if(F.col(c)).alias(c) for c in marked]
    return docs.groupBy(F.col(part).alias("part"), mask.alias("mask")).agg(F.count("*").alias("n"), *counts)


def survivors(masks: np.ndarray, counts: np.ndarray, n_filters: int) -> np.ndarray:
    """The sums of ``counts`` that each set of filters leaves, by the set's bits.

    The sets are walked in Gray-code order, where neighbours differ by one filter: each cell
    keeps the number of active filters it fails, and the running sums change only by cells
    whose number leaves or reaches zero.
    """
    states = np.zeros((1 << n_filters, counts.shape[1]), dtype=np.int64)
    failing = np.zeros(len(masks), dtype=np.int64)
    running, active = counts.sum(axis=0), 0
    states[0] = running
    for step in range(1, 1 << n_filters):
        toggled = (step & -step).bit_length() - 1
        active ^= 1 << toggled
        change = 1 if active >> toggled & 1 else -1
        hit = (masks >> toggled & 1).astype(bool)
        moved = hit & (failing == (0 if change == 1 else 1))
        failing[hit] += change
        running = running - change * counts[moved].sum(axis=0)
        states[active] = running
    return states


def _steps(names: str, masks: np.ndarray, counts: np.ndarray) -> Iterator[tuple]:
    n = len(names)
    states = survivors(masks, counts, n)
    everything = (1 << n) - 1
    alone = [states[0, 0] - states[1 << f, 0] for f in range(n)]
    unique = [states[everything ^ 1 << f, 0] - states[everything, 0] for f in range(n)]
    shapley = [0] * n
    for before in range(everything):
        size = before.bit_count()
        for f in (f for f in range(n) if not before >> f & 1):
            orders = factorial(size) * factorial(n - 1 - size)
            shapley[f] += orders * int(states[before, 0] - states[before | 1 << f, 0])
    for order in permutations(range(n)):
        before, label = 0, "".join(names[f] for f in order)
        for step, f in enumerate(order, 1):
            after = before | 1 << f
            lost = states[before] - states[after]
            yield label, step, states[after, 0], lost[0], alone[f] - lost[0], unique[f], *lost[1:], shapley[f]
            before = after


def audited(docs: DataFrame, part: str, filters: dict[str, str], marked: dict[str, str]) -> DataFrame:
    """One row per part, order of the filters and step in it.

    ``filters`` gives each filter's letter and the boolean column that says who fails it;
    ``marked`` names further counts of removed documents and their boolean columns. At each
    step, ``kept`` documents are left after the filter, which has ``removed`` some, while
    others that fail it were removed earlier (``redundant``). ``unique_fails`` fail no other
    filter. ``shapley`` sums what the filter removes over all orders. Without documents
    there are no parts, hence no rows.
    """
    if len(filters) > MOST_FILTERS:
        raise ValueError(f"at most {MOST_FILTERS} filters can be audited, not {len(filters)}")
    names, columns = "".join(filters), list(dict.fromkeys(marked.values()))
    places = [1 + columns.index(c) for c in marked.values()]
    fields = ["filter_order", "step", "kept", "removed", "redundant", "unique_fails", *marked, "shapley"]

    def audit(found: pd.DataFrame) -> pd.DataFrame:
        counts = found[["n", *columns]].to_numpy(dtype=np.int64)[:, [0, *places]]
        rows = pd.DataFrame(list(_steps(names, found["mask"].to_numpy(), counts)), columns=fields)
        rows.insert(0, "part", found["part"].iloc[0])
        return rows

    counted = cells(docs, part, list(filters.values()), columns)
    longs = ", ".join(f"{name} bigint" for name in fields[2:])
    # A part has at most one row per mask here, whatever its number of documents.
    return counted.groupBy("part").applyInPandas(audit, f"part string, filter_order string, step int, {longs}")
