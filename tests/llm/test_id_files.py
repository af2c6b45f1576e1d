"""Token ids of whole texts, and their way through coded files."""

from __future__ import annotations

import os

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from caresight.llm import id_files, word_bpe

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
# Texts made up for the test.
TEXTS = [None, "", " \n ", "Don't  STOP\n\nnow", "\x00a\x00", "É ́x J̌ 你好 🎉 <|endoftext|> ΑΣ", "ab" * 9000, "the cat. " * 4000]


def test_word_ids_equal_the_library_on_whole_texts(spark):
    whole = Tokenizer.from_file(TOKENIZER)
    whole.encode_special_tokens = True
    docs = spark.createDataFrame([(t,) for t in TEXTS], "text string")
    for row in docs.select("text", word_bpe.encoded(spark, F.col("text"), TOKENIZER, end=1).alias("ids")).collect():
        expected = whole.encode(row.text or "", add_special_tokens=False).ids + [1]
        assert np.frombuffer(row.ids, dtype="<u4").tolist() == expected


def test_code_lengths_are_the_best_within_the_limit():
    rng = np.random.default_rng(3)
    counts = rng.integers(0, 50, 40)
    free = id_files.code_lengths(counts, 40)
    heap, total = sorted(counts[counts > 0].tolist()), 0
    while len(heap) > 1:
        total += heap[0] + heap[1]
        heap = sorted([heap[0] + heap[1], *heap[2:]])
    assert int((counts * free).sum()) == total
    steep = 2 ** np.arange(20)
    limited = id_files.code_lengths(steep, 6)
    assert limited.max() == 6 and (0.5 ** limited.astype(float)).sum() == 1
    assert id_files.code_lengths(np.array([0, 7])).tolist() == [0, 1]


@pytest.mark.parametrize("file_ids", [700, 10**9])
def test_files_return_every_document_in_order(spark, scratch, file_ids):
    rng = np.random.default_rng(5)
    texts = [rng.zipf(1.3, n).clip(max=70_000).astype("<u4").tobytes() for n in [0, 1, id_files.BLOCK, 1500, *rng.integers(0, 90, 60)]]
    # Made-up ids: unordered, one NULL, one repeated, negative ones, and NULL ids.
    rows = [(int(i) - 9, t) for i, t in zip(rng.permutation(len(texts)), texts)] + [(None, texts[3]), (7, texts[2]), (500, None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, ids binary").repartition(5)
    folder = f"file://{scratch}/ids"
    files = id_files.write_files(docs, folder, file_ids)
    assert (files.count() > 3) == (file_ids == 700)
    found = sorted(id_files.read_files(files, folder).collect(), key=lambda r: (r.start, len(r.ids)))
    key = lambda row: (row[0] is not None, row[0] or 0, len(row[1] or b""))
    assert [(r.doc_id, bytes(r.ids)) for r in sorted(found, key=lambda r: key((r.doc_id, r.ids)))] == [
        (i, t or b"") for i, t in sorted(rows, key=key)
    ]
    at = 0
    for r in sorted(found, key=lambda r: key((r.doc_id, r.ids))):
        assert r.start == at
        at += len(r.ids) // 4


def test_no_documents_and_no_ids(spark, scratch):
    empty = spark.createDataFrame([], "doc_id bigint, ids binary")
    assert id_files.read_files(id_files.write_files(empty, f"file://{scratch}/a"), f"file://{scratch}/a").count() == 0
    bare = spark.createDataFrame([(3, b""), (2, None)], "doc_id bigint, ids binary")
    found = id_files.read_files(id_files.write_files(bare, f"file://{scratch}/b"), f"file://{scratch}/b").collect()
    assert sorted((r.doc_id, r.start, bytes(r.ids)) for r in found) == [(2, 0, b""), (3, 0, b"")]


def test_words_are_remembered_without_their_marks():
    encoder = word_bpe.Encoder(Tokenizer.from_file(TOKENIZER))
    plain, *marked = encoder.encode(["ward", "ward.", "ward,", "ward ward!"])
    assert all(ids.startswith(plain) for ids in marked)
    assert [word for word in encoder._known if "ward" in word] == ["ward"]
