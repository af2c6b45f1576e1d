"""Language identification and toxic spans: held-out accuracy and odd texts."""

from __future__ import annotations

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from caresight.llm import language_id, queries, toxic_spans
from caresight.llm.common import table

ODD = [(1, None), (2, ""), (3, " 12 ## "), (4, "the " * 60_000), (5, "İstanbul ﬀ")]


def test_languages_of_held_out_documents(spark, sf01):
    found = queries.document_languages(spark, sf01).where("held_out")
    docs = table(spark, sf01, "documents").select("doc_id", "lang")
    right = found.join(docs, "doc_id").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0]
    assert right > 0.97


def test_odd_texts_have_a_language_and_a_score(spark, sf01):
    odd = spark.createDataFrame(ODD, "doc_id bigint, text string")
    network = language_id.train(table(spark, sf01, "documents"))
    for model in (network, language_id.train(odd.withColumn("lang", F.lit(None).cast("string")))):
        rows = odd.select("doc_id", language_id.language(F.col("text"), model).alias("l")).collect()
        assert [r.l.lang_pred == "und" for r in rows][:3] == [True] * 3
        assert all(0 <= r.l.score <= 1 for r in rows)
    assert rows[3].l.lang_pred == "und"


def test_only_texts_in_learned_languages_are_known(spark, sf01):
    docs = table(spark, sf01, "documents").where("text is not null")
    held_out = F.col("doc_id") % 4 == 2
    # Junk made up for the test.
    junk = ["x7# 00 -- 19 || 4% {} 88 a", "qxzv wjkq zzxv pqjx vvkw qzjx", "9f8e7d6c5b4a 0x1f zq== Kj8+Xw2/", "## 12 a", None, " 12 "]
    network = language_id.train(docs.where(~held_out & (F.col("lang") != "es")))
    known = language_id.in_known_language(F.col("text"), network).cast("int").alias("known")
    shares = docs.where(held_out).select("lang", known).groupBy(F.col("lang") == "es").agg(F.avg("known"))
    shares = dict(shares.collect())
    assert shares[True] < 0.02 and shares[False] > 0.99
    made_up = spark.createDataFrame([(t,) for t in junk], "text string")
    assert made_up.select(known).where("known = 1").count() == 0


def test_toxic_words_are_found_and_clean_documents_left_alone(spark):
    # Sentences made up for the test.
    clean = [f"the {a} {b} goes to the {c}" for a in ("red", "old", "new") for b in ("car", "cat", "bus") for c in ("city", "sea", "hill", "farm")]
    toxic = [text.replace(" goes ", " grobnak goes ") for text in clean]
    rows = [(text, label) for texts, label in ((clean * 3, 0), (toxic, 1)) for text in texts]
    labelled = spark.createDataFrame([(i, *row) for i, row in enumerate(rows)], "doc_id int, text string, toxic int")
    field = toxic_spans.train(labelled.drop("toxic"), labelled)
    new = spark.createDataFrame([("a grobnaks sat", 0), ("a cat sat", 1), *[(t, 2) for _, t in ODD]], "text string, i int")
    found = new.select("text", "i", toxic_spans.tagged(F.col("text"), field).alias("t")).collect()
    assert found[0].t.score >= 0.5 and found[0].text[slice(*found[0].t.spans[0])] == "grobnaks"
    assert all(r.t.score < 0.5 and r.t.spans == [] for r in found[1:])
    assert toxic_spans.train(labelled, labelled.where("toxic = 0")) is None
    assert toxic_spans.train(labelled.limit(0), labelled) is None


def test_copies_take_no_places_in_the_training_samples(spark, monkeypatch):
    # Texts made up for the test; each has 50 copies.
    rows = [(f"{word} text number {i}", label, "en") for label, word in ((0, "clean"), (1, "toxic")) for i in range(12)]
    labelled = spark.createDataFrame([(i, *row) for i, row in enumerate(rows * 50)], "doc_id int, text string, toxic int, lang string")
    samples = []
    settings = toxic_spans.Settings(toxic_texts=10, clean_texts=10)
    drawn = toxic_spans.sampled(labelled.drop("toxic"), labelled, settings).collect()
    assert [len({r.text for r in drawn if r.toxic == label}) for label in (0, 1)] == [10, 10] and len(drawn) == 20
    monkeypatch.setattr(language_id.Network, "fit", lambda self, windows, labels: samples.append(windows) or self)
    language_id.train(labelled, settings=language_id.Settings(texts_per_language=20))
    assert len(samples[0]) == len(np.unique(samples[0], axis=0)) == 20


def test_marginals_match_an_enumeration_of_all_taggings():
    rng = np.random.default_rng(1)
    scores, links = rng.normal(size=(5, 1)), rng.normal(size=3)
    table_ = {(0, 0): 0.0, (0, 1): links[0], (1, 0): links[1], (1, 1): links[2]}
    total, toxic, pairs = 0.0, np.zeros(5), np.zeros((3, 4))
    for code in range(32):
        tags = [code >> i & 1 for i in range(5)]
        weight = np.exp(sum(scores[i, 0] * t for i, t in enumerate(tags)) + sum(table_[p] for p in zip(tags, tags[1:])))
        total += weight
        toxic += weight * np.array(tags)
        for i, pair in enumerate(zip(tags, tags[1:])):
            if any(pair):
                pairs[{(0, 1): 0, (1, 0): 1, (1, 1): 2}[pair], i] += weight
    marginal, linked = toxic_spans.forward_backward(scores, links)
    assert marginal[:, 0] == pytest.approx(toxic / total)
    assert linked[:, :, 0] == pytest.approx(pairs / total)


def test_scores_of_held_out_documents(spark, sf01):
    found = queries.toxicity_scores(spark, sf01).join(table(spark, sf01, "labels"), "doc_id")
    false_alarms = found.where("toxic = 0").agg(F.avg("predicted")).first()[0]
    ranked = {t: s for t, s in found.groupBy("toxic").agg(F.avg("score")).collect()}
    assert false_alarms < 0.02 and ranked[1] > 10 * ranked[0]
    assert os.path.isdir(sf01)
