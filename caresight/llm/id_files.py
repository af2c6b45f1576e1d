"""Token ids in compact binary files, coded by how often each id occurs.

Frequent ids get short codes: a canonical Huffman code of limited length, built from the
counts over all documents, so that a file only lists each id's code length. Every
document's codes start at a byte, and the place of every ``BLOCK``-th code is noted down.
Blocks are therefore independent, and a table that holds the id of every possible bit
window decodes one id of all blocks at a time.

A file is ``MAGIC``, the code lengths and then sections of documents (see ``_section``).
Its numbers are little-endian; codes are written from the highest bit.
"""

from __future__ import annotations

import io
import math
import posixpath
import struct
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from caresight.llm.common import settled
from caresight.workspace import fresh_folder

MAGIC = b"IDS1"
# Codes have at most this many bits, or as many as the number of ids needs.
LONGEST = 18
# Ids between two noted places.
BLOCK = 512
# A section is closed after the document with which it passes this many bytes.
SECTION_BYTES = 2 * 1024 * 1024
# Ids that are coded together, or one document's if it has more.
TOGETHER = 1_000_000
# Ids in one file, about a byte each. One task reads a file.
FILE_IDS = 16 * 1024 * 1024
_HEAD = struct.Struct("<IQQ")


def code_lengths(counts: np.ndarray, longest: int = LONGEST) -> np.ndarray:
    """The bits of each id's code (0 for ids that don't occur) with the least total.

    Package-merge: pairs of the cheapest items are packed ``longest`` times, and an id's
    length is the number of times it is among the items taken.
    """
    used = np.flatnonzero(counts)
    lengths = np.zeros(len(counts), dtype=np.uint8)
    if len(used) < 2:
        lengths[used] = 1
        return lengths
    order = used[np.argsort(counts[used], kind="stable")]
    weights, packages, own = counts[order].astype(np.int64), np.zeros(0, dtype=np.int64), []
    for _ in range(max(longest, math.ceil(math.log2(len(used))))):
        items = np.concatenate([weights, packages])
        cheapest = np.argsort(items, kind="stable")
        own.append(cheapest < len(weights))
        packages = items[cheapest[: len(items) // 2 * 2]].reshape(-1, 2).sum(axis=1)
    taken = 2 * len(used) - 2
    for is_id in reversed(own):
        ids = int(is_id[:taken].sum())
        lengths[order[:ids]] += 1
        taken = 2 * (taken - ids)
    return lengths


@dataclass(frozen=True)
class Code:
    """A canonical code: shorter codes come first, those of equal length by id."""

    lengths: np.ndarray

    @property
    def longest(self) -> int:
        return int(self.lengths.max(initial=1))

    def _ordered(self) -> tuple[np.ndarray, np.ndarray]:
        """The ids in code order, and the share of all bit windows that each takes."""
        used = np.flatnonzero(self.lengths)
        used = used[np.argsort(self.lengths[used], kind="stable")]
        return used, np.int64(1) << (self.longest - self.lengths[used].astype(np.int64))

    def codes(self) -> np.ndarray:
        ids, windows = self._ordered()
        found = np.zeros(len(self.lengths), dtype=np.uint64)
        found[ids] = (np.cumsum(windows) - windows) >> (self.longest - self.lengths[ids].astype(np.int64))
        return found

    def table(self) -> np.ndarray:
        """The id that each window of ``longest`` bits starts with."""
        ids, windows = self._ordered()
        found = np.zeros(1 << self.longest, dtype=np.uint32)
        found[: windows.sum()] = np.repeat(ids, windows)
        return found


def pack(documents: list[np.ndarray], lengths: np.ndarray, codes: np.ndarray) -> list[tuple[bytes, bytes]]:
    """Each document's codes, and the bit at which each of its blocks starts."""
    sizes = np.array([len(d) for d in documents], dtype=np.int64)
    ids = np.concatenate([*documents, np.zeros(0, dtype=np.uint32)]).astype(np.int64)
    bits = lengths[ids].astype(np.int64)
    ends = np.concatenate([[0], np.cumsum(bits)])
    edges = np.concatenate([[0], np.cumsum(sizes)])
    used = ends[edges[1:]] - ends[edges[:-1]]
    space = -(-used // 8) * 8
    first = np.cumsum(space) - space
    place = ends[:-1] + np.repeat(first - ends[edges[:-1]], sizes)
    # A code reaches into two 32-bit words at most; no two codes share a bit, so sums join them.
    shifted = codes[ids] << (64 - bits - (place & 31)).astype(np.uint64)
    n_words = int(space.sum()) // 32 + 2
    words = np.bincount(place >> 5, (shifted >> np.uint64(32)).astype(np.float64), n_words)
    words += np.bincount((place >> 5) + 1, (shifted & np.uint64(0xFFFFFFFF)).astype(np.float64), n_words)
    raw = words.astype(">u4").tobytes()
    found = []
    for document, (start, size) in enumerate(zip(first.tolist(), space.tolist())):
        blocks = place[edges[document] : edges[document + 1] : BLOCK] - start
        found.append((raw[start // 8 : (start + size) // 8], blocks.astype("<u8").tobytes()))
    return found


def unpack(raw: bytes, places: np.ndarray, sizes: np.ndarray, lengths: np.ndarray, table: np.ndarray) -> np.ndarray:
    """The ids of blocks that start at the bits ``places`` of ``raw`` and hold ``sizes`` ids."""
    longest = int(table.size).bit_length() - 1
    padded = np.frombuffer(raw + bytes(8), dtype=np.uint8).astype(np.uint32)
    windows = padded[:-3] << 24 | padded[1:-2] << 16 | padded[2:-1] << 8 | padded[3:]
    order = np.argsort(-sizes, kind="stable")
    place, into = places[order].astype(np.int64), (np.cumsum(sizes) - sizes)[order]
    left = -sizes[order]
    found = np.empty(int(sizes.sum()), dtype=np.uint32)
    for step in range(int(sizes.max(initial=0))):
        n = np.searchsorted(left, -step)  # the blocks that have more ids than this step
        place, into = place[:n], into[:n]
        window = windows[place >> 3] >> (32 - longest - (place & 7)).astype(np.uint32)
        ids = table[window & np.uint32(table.size - 1)]
        found[into + step] = ids
        place = place + lengths[ids]
    return found


def _block_sizes(n_ids: np.ndarray) -> np.ndarray:
    """The ids in each block of documents with ``n_ids`` ids."""
    blocks = -(-n_ids // BLOCK)
    sizes = np.full(int(blocks.sum()), BLOCK, dtype=np.int64)
    held = blocks > 0
    sizes[np.cumsum(blocks)[held] - 1] = (n_ids - (blocks - 1) * BLOCK)[held]
    return sizes


def _section(rows: list) -> bytes:
    """Counts of documents, blocks and bytes; then each document's id (and whether it has
    one), number of ids and bytes; then the blocks' places; then the codes."""
    known = np.array([row.known for row in rows], dtype=np.uint8)
    names = np.array([row.doc_id for row in rows], dtype="<i8")
    n_ids = np.array([row.n_ids for row in rows], dtype="<u8")
    n_bytes = np.array([len(row.bits) for row in rows], dtype="<u8")
    places, codes = b"".join(row.places for row in rows), b"".join(row.bits for row in rows)
    head = _HEAD.pack(len(rows), len(places) // 8, len(codes))
    return b"".join([head, known.tobytes(), names.tobytes(), n_ids.tobytes(), n_bytes.tobytes(), places, codes])


def _sections(stream: io.BufferedIOBase) -> Iterator[tuple]:
    """Known flags, names, numbers of ids and all ids of each section of a file."""
    if stream.read(4) != MAGIC:
        raise ValueError("not a file of token ids")

    def numbers(kind: str, n: int) -> np.ndarray:
        size = np.dtype(kind).itemsize * n
        if len(raw := stream.read(size)) < size:
            raise EOFError("a file of token ids ends early")
        return np.frombuffer(raw, dtype=kind)

    lengths = np.frombuffer(zlib.decompress(numbers("u1", int(numbers("<u4", 1)[0])).tobytes()), dtype=np.uint8)
    table = Code(lengths).table()
    while head := stream.read(_HEAD.size):
        n, n_blocks, n_bytes = _HEAD.unpack(head)
        known, names = numbers("u1", n), numbers("<i8", n)
        n_ids, sizes = numbers("<u8", n).astype(np.int64), numbers("<u8", n).astype(np.int64)
        blocks = -(-n_ids // BLOCK)
        places = numbers("<u8", n_blocks).astype(np.int64) + np.repeat((np.cumsum(sizes) - sizes) * 8, blocks)
        codes = numbers("u1", n_bytes).tobytes()
        yield known, names, n_ids, unpack(codes, places, _block_sizes(n_ids), lengths, table)


def counted(ids: DataFrame) -> np.ndarray:
    """How often each id occurs; as long as the vocabulary, whatever the number of texts."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(0, dtype=np.int64)
        for packed in (packed for batch in batches for packed in batch["ids"] if packed):
            found = np.bincount(np.frombuffer(packed, dtype="<u4"))
            if len(found) > len(total):
                total = np.pad(total, (0, len(found) - len(total)))
            total[: len(found)] += found
        used = np.flatnonzero(total)
        yield pd.DataFrame({"id": used, "n": total[used]})

    sums = ids.select("ids").mapInPandas(count, "id bigint, n bigint").groupBy("id").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros(int(sums["id"].max()) + 1 if len(sums) else 1, dtype=np.int64)
    counts[sums["id"].to_numpy(dtype=np.int64)] = sums["n"]
    return counts


def write_files(documents: DataFrame, folder: str, file_ids: int = FILE_IDS) -> DataFrame:
    """Writes the ids of all ``documents`` in ascending order of doc_id; returns the files.

    ``documents`` has doc_id (bigint; NULL comes first) and ids (binary, little-endian
    unsigned 32-bit integers; NULL counts as none). Rows that share a doc_id are all
    written, ordered by their ids. ``folder`` must be reachable from every executor. Each
    file is a row (path, n_documents, n_ids, start), start being the number of ids in the
    files before it. A task that is run again writes new files; only those returned count.
    """
    spark = documents.sparkSession
    kept = fresh_folder(spark, "token-ids")
    # Ids are read twice, to count and to write them, but texts are encoded only once.
    documents.select("doc_id", "ids").write.option("compression", "zstd").parquet(kept)
    stored = spark.read.parquet(kept)
    counts = counted(stored)
    lengths = code_lengths(counts)
    codes = Code(lengths).codes()
    parts = max(1, math.ceil(int(counts.sum()) / file_ids))
    inner = [i / parts for i in range(1, parts)]
    edges = np.zeros(0, dtype=np.int64)
    if inner:
        found = stored.select(F.percentile_approx("doc_id", inner, 100 * parts)).first()[0]
        edges = np.array(found or [], dtype=np.int64)

    def coded(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            held = batch["ids"].str.len().fillna(0).cumsum() // (4 * TOGETHER)
            for _, some in batch.groupby(held.to_numpy()):
                ids = [np.frombuffer(packed or b"", dtype="<u4") for packed in some["ids"]]
                blobs = pack(ids, lengths, codes)
                yield pd.DataFrame({
                    "part": np.where(some["known"], np.searchsorted(edges, some["doc_id"]), 0),
                    "known": some["known"].to_numpy(), "doc_id": some["doc_id"].to_numpy(), "n_ids": list(map(len, ids)),
                    "places": [places for _, places in blobs], "bits": [bits for bits, _ in blobs],
                })

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root, recursive=True)
        shown = zlib.compress(lengths.tobytes())
        done, out, rows, held = [], None, [], 0
        for row in (row for batch in batches for row in batch.itertuples(index=False)):
            if done and row.part != done[-1][0] and out:
                out.write(_section(rows))
                out.close()
                out, rows, held = None, [], 0
            if not out:
                done.append([row.part, posixpath.join(root, f"{row.part:06d}-{uuid.uuid4().hex}.ids"), 0, 0])
                out = store.open_output_stream(done[-1][1], compression=None)
                out.write(MAGIC + struct.pack("<I", len(shown)) + shown)
            rows.append(row)
            done[-1][2] += 1
            done[-1][3] += row.n_ids
            held += len(row.bits)
            if held >= SECTION_BYTES:
                out.write(_section(rows))
                rows, held = [], 0
        if out:
            if rows:
                out.write(_section(rows))
            out.close()
        yield pd.DataFrame(done, columns=["part", "path", "n_documents", "n_ids"])

    named = stored.select(
        F.col("doc_id").isNotNull().alias("known"), F.coalesce("doc_id", F.lit(0)).alias("doc_id"), "ids"
    )
    shape = "part int, known boolean, doc_id bigint, n_ids bigint, places binary, bits binary"
    dealt = named.mapInPandas(coded, shape).repartitionById(parts, F.col("part"))
    files = dealt.sortWithinPartitions("part", "known", "doc_id", "n_ids", "bits").mapInPandas(
        write, "part int, path string, n_documents bigint, n_ids bigint"
    )
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    start = F.coalesce(F.sum("n_ids").over(before), F.lit(0))
    return settled(files).select("path", "n_documents", "n_ids", start.alias("start"))


def read_files(files: DataFrame, folder: str) -> DataFrame:
    """The documents of all ``files`` (path, start): doc_id, start (the ids of all documents
    before it) and ids. ``folder`` names the file system that holds them."""

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, _ = fs.FileSystem.from_uri(folder)
        for file in (file for batch in batches for file in batch.itertuples(index=False)):
            start = file.start
            with store.open_input_stream(file.path, compression=None) as stream:
                for known, names, n_ids, ids in _sections(stream):
                    edges = np.concatenate([[0], np.cumsum(n_ids)])
                    raw = ids.astype("<u4").tobytes()
                    yield pd.DataFrame({
                        "doc_id": names,
                        "known": known.astype(bool),
                        "start": start + edges[:-1],
                        "ids": [raw[4 * a : 4 * b] for a, b in zip(edges[:-1].tolist(), edges[1:].tolist())],
                    })
                    start += int(edges[-1])

    dealt = files.select("path", "start").repartition(max(1, files.count()))
    found = dealt.mapInPandas(read, "doc_id bigint, known boolean, start bigint, ids binary")
    return found.select(F.when(F.col("known"), F.col("doc_id")).alias("doc_id"), "start", "ids")
