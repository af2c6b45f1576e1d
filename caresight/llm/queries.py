"""The operators of this subpackage applied to the standard tables of a folder.

Each function takes the session and the folder and returns one row per document, page
or query vector, with digests and counts in place of the operators' bulky outputs.
"""

from __future__ import annotations

import os

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from caresight.llm import (
    bpe, filter_audit, host_quality, id_files, jaccard_join, language_id, licenses, mixing, neighbours, sharding, toxic_spans, warc, word_bpe,
)
from caresight.llm.common import remainder, settled, table
from caresight.workspace import fresh_folder

# Runs of anything but a blank and the control characters tab to carriage return.
WORD = r"[^\x20\x09-\x0D]+"
CAPITALS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"
SYMBOLS = b"#$%&*|"
# Parts in which the revisits of one record are looked up.
REVISIT_PARTS = 64


def n_words(text: str = "text") -> Column:
    """The number of words in a text, 0 for NULL."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("bigint")


def token_digests(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Every document's token count, and digests of its token ids and of what they decode to."""
    ranks = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    ids = table(spark, folder, "documents").select("doc_id", bpe.encoded(spark, F.col("text"), ranks).alias("ids"))
    return ids.select(
        "doc_id",
        (F.length("ids") / 4).cast("bigint").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(bpe.decoded(spark, F.col("ids"), ranks), 256).alias("decoded_sha256"),
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words taken of every document when sources are mixed to their target weights."""
    docs = table(spark, folder, "documents").select("doc_id", "source", n_words().alias("size"))
    return mixing.mixed(docs).select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken")
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's language, learned from three quarters of the labelled documents."""
    docs = table(spark, folder, "documents").select(
        "doc_id", "text", "lang", (remainder("doc_id", 4) == 2).alias("held_out")
    )
    network = language_id.train(docs.where(~F.col("held_out")))
    found = language_id.language(F.col("text"), network)
    return docs.select("doc_id", "held_out", found.alias("found")).select("doc_id", "held_out", "found.*")


def shuffled_shards(spark: SparkSession, folder: str) -> DataFrame:
    """The place of every document after a uniform shuffle into eight shards."""
    raw = F.encode("text", "utf-8")
    docs = table(spark, folder, "documents").select(
        "doc_id",
        (F.coalesce(F.length(raw), F.lit(0)) + 1).cast("bigint").alias("size"),
        F.crc32(raw).alias("text_crc32"),
    )
    placed = sharding.shuffled(docs, 8, ["doc_id", "text_crc32", "size"])
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def toxic_field(spark: SparkSession, folder: str) -> toxic_spans.Field | None:
    """A toxicity model learned from the labels that may be learned from."""
    labels = table(spark, folder, "labels").where(remainder("doc_id", 5) != 0)
    return toxic_spans.train(table(spark, folder, "documents"), labels)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's toxicity, learned from four fifths of the labelled documents."""
    field = toxic_field(spark, folder)
    found = toxic_spans.tagged(F.col("text"), field)
    docs = table(spark, folder, "documents")
    return docs.select("doc_id", (remainder("doc_id", 5) == 0).alias("held_out"), found.alias("found")).select(
        "doc_id", "held_out", "found.score", (F.col("found.score") >= 0.5).cast("int").alias("predicted"), "found.spans"
    )


def archived_pages(spark: SparkSession, folder: str, archives: str | None = None) -> DataFrame:
    """Every page's payload as read back from the WARC archives it was written to."""
    archives = archives or fresh_folder(spark, "warc")
    pages = table(spark, folder, "pages").select(
        F.col("page_id").alias("record_id"), F.col("url").alias("uri"), F.encode("html", "utf-8").alias("payload")
    )
    written = warc.write_archives(pages, archives, date="2024-01-01T00:00:00Z")
    records = settled(warc.read_archives(written, archives).where("is_last").drop("chunk"))
    # A revisit's payload is that of the record it refers to. Revisits are dealt in parts, so
    # that those of a payload with very many copies don't meet in one task.
    records = records.withColumn("part", F.pmod(F.xxhash64("record_id"), F.lit(REVISIT_PARTS)))
    responses = records.where("record_type = 'response'").select(
        F.col("record_id").alias("refers_to"), F.struct("payload_bytes", "payload_digest").alias("held")
    )
    asked = records.where("refers_to is not null").select("refers_to", "part").distinct()
    held = asked.join(responses, "refers_to").groupBy("refers_to", "part").agg(F.max("held").alias("held"))
    records = records.join(held, ["refers_to", "part"], "left")
    return records.select(
        F.col("record_id").cast("bigint").alias("page_id"),
        F.coalesce("held.payload_bytes", "payload_bytes").alias("payload_bytes"),
        F.coalesce("held.payload_digest", "payload_digest").alias("payload_digest"),
        "record_type",
        F.col("refers_to").cast("bigint").alias("refers_to"),
    )


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's licence notices."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    return licenses.scanned(docs).drop("text")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's quality measures and the verdict on it, by its own rules and its source's."""
    return host_quality.judged(table(spark, folder, "documents"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector."""
    vectors = table(spark, folder, "embeddings").select(F.col("vec_id").alias("id"), F.col("embedding").alias("vector"))
    return neighbours.nearest(vectors, vectors.where("id % 20 = 0"), 20).withColumnRenamed("id", "vec_id")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's number of five-word shingles and its group of near duplicates."""
    found = jaccard_join.grouped(table(spark, folder, "documents"))
    return found.withColumnsRenamed({"n_ngrams": "n_shingles", "component": "component_id"})


def stored_token_ids(
    spark: SparkSession, folder: str, files: str | None = None, tokenizers: str | None = None
) -> DataFrame:
    """Every document's place among all token ids, as read back from the files they were written to."""
    files = files or fresh_folder(spark, "id-files")
    path = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    ids = table(spark, folder, "documents").select("doc_id", word_bpe.encoded(spark, F.col("text"), path, end=1).alias("ids"))
    found = id_files.read_files(id_files.write_files(ids, files), files)
    return found.select(
        "doc_id", "start", (F.length("ids") / 4).cast("bigint").alias("n_tokens"), F.crc32("ids").alias("ids_crc32")
    )


def text_failures(texts: pd.Series) -> pd.DataFrame:
    """Which of four text filters each UTF-8 text fails: under 200 words, under half of its
    words different, over 3% capitals A-Z, any of the symbols. NULL counts as empty."""
    found = []
    for raw in texts:
        raw = raw or b""
        words = raw.split()  # at a blank and the control characters tab to carriage return
        capitals = len(raw) - len(raw.translate(None, CAPITALS))
        characters = len(raw.decode("utf-8", "replace"))
        found.append((
            len(words) < 200, 2 * len(set(words)) < len(words), 100 * capitals > 3 * characters,
            len(raw.translate(None, SYMBOLS)) < len(raw),
        ))
    return pd.DataFrame(found, columns=["few_words", "few_different", "many_capitals", "symbols"])


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """What five filters remove of each language's documents, in every order they can run in."""
    labels = table(spark, folder, "labels").groupBy("doc_id").agg(
        F.coalesce(F.max(F.col("quality") == 1), F.lit(False)).alias("good"),
        F.coalesce(F.max(F.col("toxic") == 1), F.lit(False)).alias("is_toxic"),
    )
    failures = F.pandas_udf(
        text_failures, "few_words boolean, few_different boolean, many_capitals boolean, symbols boolean"
    )
    docs = table(spark, folder, "documents").select(
        "doc_id", "text", F.coalesce("lang", F.lit("")).alias("lang"), failures(F.col("text").cast("binary")).alias("failed")
    )
    judged = filter_audit.repeated(docs, "doc_id", "text", "copy").join(labels, "doc_id", "left")
    filters = {"A": "few_words", "B": "few_different", "C": "many_capitals", "D": "symbols", "E": "copy"}
    return filter_audit.audited(
        judged.select("*", "failed.*"), "lang", filters, {"good_lost": "good", "toxic_lost": "is_toxic"}
    )
