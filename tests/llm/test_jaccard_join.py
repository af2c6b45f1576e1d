"""The similarity join against a comparison of all pairs."""

from __future__ import annotations

import random
import re

import numpy as np

from caresight.llm import jaccard_join
from caresight.llm.components import components


def shingles(text: str | None) -> set:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return set()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))}


def by_all_pairs(docs: list[tuple]) -> dict:
    sets = [shingles(text) for _, text in docs]
    parent = list(range(len(docs)))

    def find(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= 80 * len(a | sets[j]):
                low, high = sorted((find(i), find(j)), key=lambda k: docs[k][0])
                parent[high] = low
    return {key: (len(sets[i]), docs[find(i)][0]) for i, (key, _) in enumerate(docs)}


def made_up_documents() -> list[tuple]:
    """Texts made up for the test: chains of ever more changed copies, shared lines, odd texts."""
    rng = random.Random(5)
    vocabulary = [f"w{i}" for i in range(400)]
    line = " ".join(rng.choices(vocabulary, k=30))
    texts = [None, "", " \n", "a", "A", "a b", "a\tB", "a b c d e", "a b c d e f", "x" * 50_000, "é É", "é é"]
    for size in (12, 60, 200, 900):
        for _ in range(6):
            words = rng.choices(vocabulary, k=size)
            for step in range(12):
                texts.append(" ".join(words) + ("\n" + line if step % 4 == 3 else ""))
                for _ in range(max(1, size // 90)):
                    words[rng.randrange(len(words))] = rng.choice(vocabulary)
    rng.shuffle(texts)
    return [(1000 - i, text) for i, text in enumerate(texts)]


def test_groups_match_a_comparison_of_all_pairs(spark):
    docs = made_up_documents()
    expected = by_all_pairs(docs)
    frame = spark.createDataFrame(docs, "doc_id bigint, text string").repartition(5)
    for settings in (jaccard_join.Settings(), jaccard_join.Settings(tally_bits=2, block=5)):
        rows = jaccard_join.grouped(frame, settings=settings).collect()
        assert {r.doc_id: (r.n_ngrams, r.component) for r in rows} == expected
        assert len(rows) == len(docs)


def test_families_when_an_ngram_has_more_rows_than_are_held(spark):
    settings = jaccard_join.Settings(held_rows=3)
    docs = [(i, f"{i} " + " ".join(f"w{k}" for k in range(40))) for i in range(30)]
    frame = spark.createDataFrame(docs, "doc_id bigint, text string")
    assert {r.component for r in jaccard_join.grouped(frame, settings=settings).collect()} == {0}


def test_repeated_rows_null_keys_and_clashing_columns(spark):
    rows = [(5, "a b c", 1), (5, "a b c", 1), (None, "a b c", 1), (None, None, 1)]
    frame = spark.createDataFrame(rows, "doc_id bigint, text string, node int")
    found = sorted(map(tuple, jaccard_join.grouped(frame).collect()), key=str)
    assert found == sorted([(5, 1, 5), (5, 1, 5), (None, 1, 5), (None, 0, None)], key=str)
    assert jaccard_join.grouped(frame.limit(0)).count() == 0


def test_components_of_a_long_chain(spark):
    ids = np.random.default_rng(3).permutation(300).tolist()
    edges = spark.createDataFrame([*zip(ids, ids[1:]), (900, 901), (7, 7)], "a bigint, b bigint")
    assert dict(components(edges).collect()) == {**{i: 0 for i in range(1, 300)}, 901: 900}
