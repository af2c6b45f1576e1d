"""Licence notices and quality measures against plain Python versions of both."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from caresight.llm import host_quality, licenses

# Texts made up for the test.
TEXTS = [
    None,
    "",
    " \t\n ",
    "one two three",
    "a b c a b c",
    "a a a a a a",
    "a b c d a b c d e\n\n a b\na b\na b \nx",
    "Released under the MIT License. under  the\nmit-license",
    "under the mit under the mit license license",
    "Licensed under the Apache License, Version 2.0. Also CC BY-NC 4.0!",
    "ÄÖ mit Ünder under the mit license x # * $ % & | < >",
    "This work is licensed under the GNU General Public License, version 3.",
    "GNU General Public License version 3",
    "word " * 3000 + "cc by nc",
    "x" * 100_000,
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, text, f"host{i % 2}" if i else None, "clash") for i, text in enumerate([*TEXTS, TEXTS[7]])]
    return spark.createDataFrame(rows, "doc_id bigint, text string, source string, labels string")


def places(words: list[str], phrase: str) -> list[int]:
    key = phrase.split()
    return [i for i in range(len(words)) if words[i : i + len(key)] == key]


def expected_notices(text: str | None) -> tuple:
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
    found = {
        "mit": places(words, "under the mit license"),
        "apache-2": places(words, "apache license version 2"),
        "cc-by-nc": places(words, "cc by nc"),
    }
    starts = [i for at in found.values() for i in at]
    labels = ",".join(sorted(label for label, at in found.items() if at))
    return len(words), len(starts), min(starts, default=None), max(starts, default=None), labels


def test_notices_match_a_plain_scan(docs):
    for row in licenses.scanned(docs).collect():
        got = row.n_words, row.n_base, row.first_word, row.last_word, row.base_labels
        assert got == expected_notices(row.text), row.text
        assert set(filter(None, row.base_labels.split(","))) <= set(row.labels.split(","))
        assert 0 <= row.score <= 1


def test_a_notice_needs_its_words_in_place(docs):
    labels = {row.text: row.labels for row in licenses.scanned(docs).collect()}
    assert labels[TEXTS[11]] == "gpl-3"
    assert labels[TEXTS[12]] == ""


FSF = "{} is free software{} you can redistribute it and/or modify\n * it under the terms of the GNU {}General Public License as published by\n * the Free Software Foundation{} either version {} of the License, or (at your option) any later version."
HEADERS = {
    FSF.format("This program", ":", "", ",", "3"): "gpl-3",
    FSF.format("This program", ";", "", ";", "2"): "gpl-2",
    FSF.format("This library", ";", "Lesser ", ";", "2.1"): "lgpl-2",
    FSF.format("This library", ";", "Library ", ";", "2"): "lgpl-2",
    FSF.format("This program", ":", "Lesser ", ",", "3"): "lgpl-3",
    FSF.format("This program", ":", "Affero ", ",", "3"): "agpl-3",
    "you can redistribute it and/or modify it under the terms of version 2 of the GNU General Public License as published by the Free Software Foundation.": "gpl-2",
    "Distributed under the GNU General Public License v3.0.": "gpl-3",
    "either the GNU General Public License Version 2 or later, or under the terms of the GNU Lesser General Public License Version 2.1 or later": "lgpl-2",
    "under the terms of either the GNU General Public License Version 3, or the GNU Lesser General Public License Version 2.1": "gpl-3,lgpl-2",
    "This Source Code Form is subject to the terms of the Mozilla Public\nLicense, v. 2.0. If a copy of the MPL was not distributed with this file": "mpl-2",
    "subject to the Mozilla Public License Version 1.1 (the \"License\"); version 2": "mpl-1",
    "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.": "cc-by-sa",
    "Subject to the terms of the Eclipse Public License v2.0": "epl-2",
    "Distributed under the Boost Software License, Version 1.0.": "boost-1",
    "pictures: CC BY-SA, licensed by nobody": "",
    "This is free and unencumbered software released into the public domain.": "unlicense",
    "under the GNU General Public License or the Apache License, Version 2.0": "apache-2",
    "The GNU General Public License version 3 is discussed here.": "",
    "Permission to use, copy, modify, and/or distribute this software for any\npurpose with or without fee is hereby granted, provided that the above\ncopyright notice and this permission notice appear in all copies.": "isc",
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that": "bsd",
}


def test_standard_headers_are_found(spark):
    docs = spark.createDataFrame([(text,) for text in HEADERS], "text string")
    assert {row.text: row.labels for row in licenses.scanned(docs).collect()} == HEADERS


def expected_measures(text: str | None) -> tuple:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    runs = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    often = {run for run in set(runs) if runs.count(run) > 1} if len(words) < 100 else set(runs)
    covered = {i + k for i, run in enumerate(runs) if run in often for k in range(3)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall(r"[#*$%&|<>]", text)),
        len(lines) - len(set(lines)),
        len(covered),
    )


def test_measures_match_a_plain_count(docs):
    rows = host_quality.judged(docs.where(F.col("doc_id") != 13)).join(docs.select("doc_id", "text"), "doc_id").collect()
    assert len(rows) == len(TEXTS)
    for row in rows:
        got = row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words
        want = expected_measures(row.text)
        assert got == want, row.text
        assert row.base_failed == (want[0] < 50 or 100 * want[4] > 50 * want[0])
        assert not (row.base_failed and row.kept)


def test_a_failing_host_drops_its_good_documents(spark):
    good = " ".join(f"w{i}" for i in range(60))
    rows = [("bad", "short")] * 95 + [("bad", good)] * 5 + [("fine", good)] * 100 + [("tiny", good), ("tiny", "short")]
    docs = spark.createDataFrame([(i, *row) for i, row in enumerate(rows)], "doc_id bigint, source string, text string")
    kept = host_quality.judged(docs).join(docs, "doc_id").where("not base_failed").groupBy("source").agg(F.min("kept"), F.max("kept"))
    verdicts = {source: (low, high) for source, low, high in kept.collect()}
    assert verdicts["bad"] == (False, False)
    assert verdicts["fine"] == (True, True)


def test_empty_tables(docs):
    assert licenses.scanned(docs.limit(0)).count() == 0
    assert host_quality.judged(docs.limit(0)).count() == 0
