"""The audit of filter orders against running every order over the documents."""

from __future__ import annotations

import re
from collections import Counter
from itertools import permutations

import pytest

from caresight.llm import filter_audit, queries

# Texts made up for the test.
LONG = " ".join(f"w{i}" for i in range(220))
TEXTS = [None, "", " \n", LONG, LONG, LONG + " #", "A " * 300, "a b " * 150, "a b " * 150, "É " * 99 + "BC", "x\x0by\x1cz " * 70, "5%"]


def _fails(rows: list[tuple]) -> list[dict]:
    found = []
    for doc_id, text, *_ in rows:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        found.append({
            "A": len(words) < 200,
            "B": 100 * len(set(words)) < 50 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 3 * len(text),
            "D": bool(re.search(r"[#$%&*|]", text)),
            "E": any((other or "") == text and i < doc_id for i, other, *_ in rows),
        })
    return found


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("audit"))
    rows = [(90 - i if i % 2 else i, t, ["en", None, "", "de"][i % 4], "clash") for i, t in enumerate([*TEXTS, *TEXTS[:7]])]
    labels = [(i, [0, 1, None][i % 3], i % 2) for i in range(0, 91, 2)] + [(81, 1, 1)]
    spark.createDataFrame(rows, "doc_id bigint, text string, lang string, failed string").write.parquet(f"{root}/documents.parquet")
    spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int").write.parquet(f"{root}/labels.parquet")
    return root, rows, labels


def test_every_order_equals_running_it(spark, folder):
    root, rows, labels = folder
    fails = _fails(rows)
    good, toxic = {i for i, q, _ in labels if q == 1}, {i for i, _, t in labels if t == 1}
    expected, shapley = {}, Counter()
    for part in {lang or "" for _, _, lang, _ in rows}:
        own = [(r[0], f) for r, f in zip(rows, fails) if (r[2] or "") == part]
        for order in map("".join, permutations("ABCDE")):
            left = own
            for step, name in enumerate(order, 1):
                out = [i for i, f in left if f[name]]
                left = [(i, f) for i, f in left if not f[name]]
                failing = sum(f[name] for _, f in own)
                unique = sum(f[name] and sum(f.values()) == 1 for _, f in own)
                shapley[part, name] += len(out)
                expected[part, order, step] = (
                    len(left), len(out), failing - len(out), unique, len(good & set(out)), len(toxic & set(out))
                )
    found = queries.filter_interactions(spark, root).collect()
    assert len(found) == len(expected) == 3 * 120 * 5
    for r in found:
        assert tuple(r)[3:9] == expected[r.part, r.filter_order, r.step]
        assert r.shapley == shapley[r.part, r.filter_order[r.step - 1]]


def test_copies_with_odd_keys(spark):
    # Made-up rows: a repeated row, a missing key and a missing text.
    rows = [(1, "a"), (1, "a"), (2, "a"), (None, "a"), (None, "b"), (4, "b"), (6, None), (5, ""), (7, None)]
    docs = spark.createDataFrame(rows, "id bigint, text string")
    found = Counter((r.id, r.again) for r in filter_audit.repeated(docs, "id", "text", "again").collect())
    assert found == Counter({(1, False): 2, (2, True): 1, (None, False): 2, (4, False): 1, (5, False): 1, (6, True): 1, (7, True): 1})


def test_no_documents_and_too_many_filters(spark):
    docs = spark.createDataFrame([], "lang string, bad boolean")
    assert filter_audit.audited(docs, "lang", {"A": "bad"}, {}).count() == 0
    with pytest.raises(ValueError):
        filter_audit.audited(docs, "lang", dict.fromkeys("ABCDEFGH", "bad"), {})
