"""Token coding, archives, sharding, mixing and neighbours against plain versions."""

from __future__ import annotations

import gzip
import hashlib
import os
from collections import Counter, defaultdict

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from caresight.llm import bpe, mixing, neighbours, sharding, warc

RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
# Texts made up for the test.
TEXTS = [None, "", " ", "don't  stop\n\n", "\x00a\x00", "é 你好 🎉 <|endoftext|> <unk> ▁x", "ab" * 20_000, "Hello world 123"]


def test_token_ids_equal_the_reference_encoder(spark):
    encoder = tiktoken.Encoding("own", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=bpe.read_ranks(RANKS), special_tokens={})
    docs = spark.createDataFrame([(t,) for t in TEXTS], "text string")
    ids = docs.select("text", bpe.encoded(spark, F.col("text"), RANKS).alias("ids"))
    for row in ids.select("*", bpe.decoded(spark, F.col("ids"), RANKS).alias("back")).collect():
        assert np.frombuffer(row.ids, dtype="<u4").tolist() == encoder.encode_ordinary(row.text or "")
        assert bytes(row.back).decode() == (row.text or "")


def test_archives_hold_every_payload(spark, scratch):
    # Pages made up for the test; 300,000 bytes take two chunks.
    pages = [(1, None), (2, b""), (3, b"s" * 99), (4, b"s" * 99), (7, b"x" * 300_000), (5, b"x" * 300_000),
             (6, b"\r\n\r\nWARC/1.1\r\n" * 20), (None, b"x" * 300_000), (9, b"x" * warc.CHUNK_BYTES)]
    frame = spark.createDataFrame([(i, f"http://a.b/{i} \n", p) for i, p in pages], "record_id bigint, uri string, payload binary")
    written = warc.write_archives(frame, f"file://{scratch}/warc", "2024-01-01T00:00:00Z")
    rows = warc.read_archives(written, f"file://{scratch}/warc").collect()
    payloads = defaultdict(bytes)
    for row in rows:
        payloads[row.record_id] += row.chunk
        assert hashlib.sha256(payloads[row.record_id]).hexdigest() == row.payload_digest
        assert len(payloads[row.record_id]) == row.payload_bytes
    found = {r.record_id: (r.record_type, r.refers_to) for r in rows if r.is_last}
    assert found["7"] == found[None] == ("revisit", "5")
    assert {i for i, (kind, _) in found.items() if kind == "response"} == {"1", "2", "3", "4", "5", "6", "9"}
    assert all(payloads[str(i)] == (p or b"") for i, p in pages if str(i) in "1234569")
    assert max(r.chunk_no for r in rows) == 1
    assert sum(gzip.open(r.path).read().count(b"WARC-Record-ID") for r in written.collect()) == len(pages)


def test_shuffle_fills_shards_exactly(spark):
    rows = [(i if i % 9 else None, "clash") for i in range(1003)] + [(7, "clash")] * 50
    docs = spark.createDataFrame(rows, "doc_id bigint, block string")
    settings = sharding.Settings(blocks=16, cells_per_shard=4)
    placed = sharding.shuffled(docs, 8, ["doc_id"], settings).collect()
    assert Counter((r.doc_id, r.block) for r in placed) == Counter(rows)
    slots = defaultdict(list)
    for r in placed:
        slots[r.shard].append(r.slot)
    assert sorted(map(len, slots.values())) == [131] * 3 + [132] * 5
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert sharding.shuffled(docs.limit(0), 8, ["doc_id"]).count() == 0


def test_hypergeometric_draws_follow_their_law():
    rng = np.random.default_rng(2)
    draws = np.array([sharding.hypergeometric(rng, 30, 70, 20) for _ in range(20_000)])
    assert draws.mean() == pytest.approx(6, abs=0.05)
    assert draws.var() == pytest.approx(20 * 0.3 * 0.7 * 80 / 99, rel=0.05)
    assert 0 < sharding.hypergeometric(rng, 10**11, 10**11, 10**10) < 10**10


def test_mixed_sources_meet_their_targets(spark):
    rng = np.random.default_rng(4)
    sizes = rng.lognormal(4, 1.2, 4000).astype(int).tolist()
    rows = [(i, [None, "a", "b", "b", "b", "b", "b", "c", ""][i % 9], n) for i, n in enumerate(sizes)] + [(1, "a", None), (None, "z", 0)]
    docs = spark.createDataFrame(rows, "doc_id bigint, source string, size bigint")
    mixed = mixing.mixed(docs)
    found = mixed.collect()
    assert Counter((r.doc_id, r.source, r.size) for r in found) == Counter(rows)
    assert {r.copies for r in found} <= {0, 1, 2}
    taken, target = Counter(), {}
    for r in found:
        taken[r.source] += r.copies * (r.size or 0)
        target[r.source] = r.target
    assert sum(target.values()) == pytest.approx(1.5 * sum(sizes))
    assert all(abs(taken[s] - target[s]) <= max(sizes) for s in target)
    assert sorted(map(str, mixing.mixed(docs.repartition(7)).collect())) == sorted(map(str, found))
    assert mixing.mixed(docs.limit(0)).count() == 0


def test_targets_share_the_excess():
    assert mixing.targets([10, 100, 100], [3, 1, 2], 120, 2) == pytest.approx([20, 100 / 3, 200 / 3])
    assert mixing.targets([0, 10], [3, 1], 15, 2) == pytest.approx([0, 15])


def test_neighbours_with_copies_and_unusable_vectors(spark):
    rng = np.random.default_rng(6)
    vectors = rng.normal(size=(1500, 16)).astype(np.float32)
    vectors[100:400] = vectors[100]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(2000, None), (2020, [0.0] * 16), (2040, [float("nan")] * 16), (2060, [None] * 16)]
    frame = spark.createDataFrame(rows + odd, "id bigint, vector array<float>")
    found = neighbours.nearest(frame, frame.where("id % 20 = 0"), 20).collect()
    by_query = defaultdict(list)
    for r in sorted(found, key=lambda r: (r.query_id, r.rank)):
        by_query[r.query_id].append((r.id, r.score))
    exact = vectors.astype(np.float64)
    hits = 0
    for query, got in by_query.items():
        scores = exact @ exact[query]
        best = sorted((i for i in range(1500) if i != query), key=lambda i: (-round(scores[i], 9), i))[:20]
        hits += len({i for i, _ in got} & set(best))
        assert len(got) == 20 and all(s == pytest.approx(scores[i]) for i, s in got)
    assert len(by_query) == 75 and hits >= 0.9 * 20 * 75
    assert [i for i, _ in by_query[200]] == list(range(100, 120))
    few = frame.where("id < 3")
    assert neighbours.nearest(few, few, 20).count() == 6
    assert neighbours.nearest(few.limit(0), few, 20).count() == 0


def test_few_vectors_are_compared_for_most_neighbours():
    # The share of vectors that two opened leaves hold, and of true neighbours among them.
    settings = neighbours.Settings()
    vectors = np.random.default_rng(5).normal(size=(20_000, 32))
    longest = float(np.sqrt((vectors**2).sum(axis=1).max()))
    raised = neighbours.lifted(vectors, longest)
    forest = neighbours.Forest(raised[:10_000], 7, settings.trees, settings.seed)
    leaves, found, compared = forest.leaves_of(raised), [], []
    for query in vectors[:40]:
        flat = np.append(query / np.linalg.norm(query) * longest, 0.0)
        opened = forest.search(flat, round(settings.searched * settings.trees * 2**7))
        near = np.isin(leaves, opened).sum(axis=1) >= settings.votes
        found.append(near[np.argsort(-(vectors @ query))[:21]].mean())
        compared.append(near.mean())
    assert np.mean(found) >= 0.9
    assert np.mean(compared) <= 0.3


def test_mixing_leaves_callers_columns_alone(spark):
    rows = [(i, "a" if i % 3 else None, i % 7, "kept") for i in range(60)]
    found = mixing.mixed(spark.createDataFrame(rows, "doc_id bigint, source string, size bigint, of string")).collect()
    assert len(found) == 60 and {r.of for r in found} == {"kept"}
