"""Prepares a document table for language-model training, stage by stage.

Documents in no known language and toxic ones go, one document of each group of near
duplicates stays, sources are mixed to their target weights, and the texts are encoded.
Each stage takes the documents that the one before kept, reads labels from the input
folder if it learns from them, and returns documents with the same columns; the last
one returns token ids.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caresight.llm import bpe, jaccard_join, language_id, mixing, toxic_spans
from caresight.llm.common import table
from caresight.llm.queries import n_words, toxic_field
from caresight.workspace import fresh_folder


def known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps documents whose text is in one of the languages that labelled documents have.

    Goes: texts in other languages, junk, and texts that are NULL or have no letter.
    """
    network = language_id.train(table(spark, folder, "documents"))
    return docs.where(language_id.in_known_language(F.col("text"), network))


def without_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents that have a word more likely toxic than not; those without words stay."""
    field = toxic_field(spark, folder)
    return docs.where(toxic_spans.tagged(F.col("text"), field)["score"] < 0.5)


def one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps the document with the smallest id of each group of near duplicates.

    Documents without words are in no group and stay; so do those without an id, which
    can't be told apart. Of rows that repeat an id, one stays.
    """
    groups = jaccard_join.grouped(docs)
    kept = groups.where("doc_id = component").select("doc_id").distinct()
    named = docs.where("doc_id is not null").dropDuplicates(["doc_id"]).join(kept, "doc_id", "left_semi")
    return named.unionByName(docs.where("doc_id is null"))


def mixed_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeats or drops documents so that every source has its target share of words.

    Documents without words, NULL or empty, stay once.
    """
    # Whole rows travel as one column, so that none of theirs meets those of the mix.
    rows = docs.select("doc_id", "source", n_words().alias("size"), F.struct(*docs.columns).alias("document"))
    found = mixing.mixed(rows).where("copies > 0")
    copies = F.explode(F.array_repeat("document", F.col("copies").cast("int"))).alias("document")
    return found.select(copies).select("document.*")


def encoded_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document, as little-endian unsigned 32-bit integers; none for NULL."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    ids = docs.select("doc_id", "source", bpe.encoded(spark, F.col("text"), ranks).alias("token_ids"))
    return ids.withColumn("n_tokens", (F.length("token_ids") / 4).cast("bigint"))


STAGES = [
    ("language identification", known_languages),
    ("toxicity", without_toxic),
    ("near duplicates", one_of_each_group),
    ("source mix", mixed_sources),
    ("token encoding", encoded_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of ``sf_dir``; each writes a table that the next reads."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        written = fresh_folder(spark, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(written)
        docs = spark.read.parquet(written)
    return docs
