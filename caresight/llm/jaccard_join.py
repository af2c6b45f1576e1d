"""Documents that share most of their word n-grams: an exact Jaccard similarity join.

Every document's n-grams are put in one order, rare ones first, by counts over all
documents. Two sets that are similar enough share an n-gram among the first few of both,
so only those prefixes are joined. Lengths and positions tell which documents that meet at
an n-gram can't be similar; the others form families. Within a family, sets are split
into hash ranges to rule out more pairs, and every pair left is verified once, in blocks.

All documents with equal sets are one node throughout, so copies cost nothing. No pair of
documents is ever a row: blocks return a spanning tree of the links they find.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caresight.llm.common import settled
from caresight.llm.components import components

_FACTOR = 0x9E3779B97F4A7C15
# Bytes that part words: the blank and the control characters tab to carriage return.
_IN_WORD = np.array([b != 32 and not 9 <= b <= 13 for b in range(256)])


@dataclass(frozen=True)
class Settings:
    """Documents link when ``percent`` of their joint n-grams of ``words`` words are common.

    ``tally_bits``: n-grams are counted in 2 to this power cells; more cells tell rare ones
    apart in larger corpora, at two bytes each in every task. ``block``: sets compared
    at once are at most twice as many. ``held_rows``: rows of one n-gram that a task
    holds at a time; an n-gram with more makes one family of all its sets.
    """

    words: int = 5
    percent: int = 80
    tally_bits: int = 24
    block: int = 256
    held_rows: int = 1_000_000


# Parts in which the cells are added up, at most.
TALLY_PARTS = 256
# Bits of the filter that tells whose n-grams are worth fetching; it only saves traffic.
FILTER_BITS = 23
# Hash ranges by which the overlap of two sets is bounded.
RANGES = 64
# Columns of the incidence matrix that are multiplied at a time.
COLUMNS = 8192


class _Powers:
    """Powers of an odd factor and of its inverse modulo 2**64, as many as texts need."""

    def __init__(self):
        self.up = self.down = np.ones(1, dtype=np.uint64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            size = max(2 * len(self.up), n, 4096)
            factors = np.full((2, size), [[_FACTOR], [pow(_FACTOR, -1, 2**64)]], dtype=np.uint64)
            factors[:, 0] = 1
            self.up, self.down = np.cumprod(factors, axis=1, dtype=np.uint64)
        return self.up[:n], self.down[:n]


_powers = _Powers()


def _mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    return values ^ (values >> np.uint64(29))


def ngrams(text: str | None, words: int) -> np.ndarray:
    """The text's distinct word n-grams as sorted 64-bit hashes.

    A-Z count as small letters. A text with fewer words is one n-gram of all of them; one
    without words has none.
    """
    raw = np.frombuffer((text or "").encode("utf-8", "replace").lower(), dtype=np.uint8)
    inside = np.concatenate([[False], _IN_WORD[raw], [False]])
    borders = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = borders[::2], borders[1::2]
    if not len(starts):
        return np.empty(0, dtype=np.uint64)
    # A word's hash is a polynomial of its bytes, taken from running sums over the text.
    up, down = _powers.upto(len(raw))
    sums = np.zeros(len(raw) + 1, dtype=np.uint64)
    np.cumsum((raw + np.uint64(1)) * up, out=sums[1:])
    hashed = _mixed((sums[ends] - sums[starts]) * down[starts])
    size = min(words, len(starts))
    count = len(starts) - size + 1
    found = np.full(count, size, dtype=np.uint64)
    for i in range(size):
        found = found * np.uint64(_FACTOR) + hashed[i : count + i]
    found = np.sort(_mixed(found))
    return found[np.concatenate([[True], found[1:] != found[:-1]])]


def _cells(sets: np.ndarray, bits: int) -> np.ndarray:
    return (sets >> np.uint64(64 - bits)).astype(np.int64)


def _tally(docs: DataFrame, settings: Settings) -> np.ndarray:
    """How many n-grams of all documents fall into each cell of their hash, at most 65,535."""
    parts = min(TALLY_PARTS, 2**settings.tally_bits)
    shape = (parts, 2**settings.tally_bits // parts)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(shape, dtype=np.uint8)
        flat = total.reshape(-1)
        for batch in batches:
            for text in batch["text"]:
                # Cells of a sorted set are sorted, so runs count them.
                cells = _cells(ngrams(text, settings.words), settings.tally_bits)
                starts = np.flatnonzero(np.diff(cells, prepend=-1))
                counts = np.diff(starts, append=len(cells)) + flat[cells[starts]]
                flat[cells[starts]] = np.minimum(counts, 255)
        used = np.flatnonzero(total.any(axis=1))
        yield pd.DataFrame({"part": used, "counts": [zlib.compress(total[i].tobytes(), 1) for i in used]})

    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = (row for batch in batches for row in batch.itertuples(index=False))
        for part, same in groupby(rows, key=lambda row: row.part):
            total = np.zeros(shape[1], dtype=np.int64)
            for row in same:
                total += np.frombuffer(zlib.decompress(row.counts), dtype=np.uint8)
            yield pd.DataFrame({"part": [part], "counts": [np.minimum(total, 65_535).astype(np.uint16).tobytes()]})

    schema = "part int, counts binary"
    counted = docs.select("text").mapInPandas(count, schema).repartition("part").sortWithinPartitions("part")
    found = np.zeros(shape, dtype=np.uint16)
    for part, counts in counted.mapInPandas(add, schema).toLocalIterator():
        found[part] = np.frombuffer(counts, dtype=np.uint16)
    return found.reshape(-1)


def node_of(ngram_set: np.ndarray) -> int:
    """A signed 64-bit digest of a set."""
    return xxhash.xxh3_64_intdigest(ngram_set.tobytes()) - 2**63


def _prefixes(docs: DataFrame, settings: Settings) -> DataFrame:
    """Per document: key, n (set size), node and the set's rarest n-grams, rarest first."""
    tally = docs.sparkSession.sparkContext.broadcast(_tally(docs, settings))

    def prefix(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sizes, nodes, firsts = [], [], []
            for text in batch["text"]:
                found = ngrams(text, settings.words)
                # Sets that share fewer than this many n-grams with one are too different.
                length = len(found) - -(-len(found) * settings.percent // 100) + 1 if len(found) else 0
                order = np.argsort(tally.value[_cells(found, settings.tally_bits)], kind="stable")
                sizes.append(len(found))
                nodes.append(node_of(found))
                firsts.append(found[order[:length]].view(np.int64))
            yield pd.DataFrame({"key": batch["key"], "n": sizes, "node": nodes, "ngram": firsts})

    return docs.mapInPandas(prefix, "key bigint, n bigint, node bigint, ngram array<bigint>")


def meetings(grams: np.ndarray, sizes: np.ndarray, nodes: np.ndarray, most: np.ndarray) -> np.ndarray:
    """Edges that connect the nodes that may be similar, given rows by n-gram and size.

    Two rows of an n-gram suit each other if neither size is above the other's limit.
    """
    if len(grams) < 2:
        return np.empty((0, 2), dtype=np.int64)
    runs = np.cumsum(np.diff(grams, prepend=grams[0]) != 0)
    span = np.int64(max(most.max(), sizes.max()) + 2)
    places = np.arange(len(grams))
    keyed, limits = sizes + runs * span, np.clip(most, 0, None) + runs * span
    reached = np.maximum.accumulate(limits)
    # The earlier rows that a row allows end here; the largest limit among them must allow it.
    allowed = np.minimum(np.searchsorted(keyed, limits, side="right"), places) - 1
    later = (allowed >= 0) & (runs[allowed] == runs) & (reached[allowed] >= keyed)
    following = np.minimum.accumulate(np.where(later, places, len(grams))[::-1])[::-1]
    following = np.append(following[1:], len(grams))
    next_size = np.append(keyed, np.iinfo(np.int64).max)[following]
    kept = np.flatnonzero(later | (next_size <= limits))
    # Between two neighbours a family ends unless some earlier row allows the later one.
    goes_on = (runs[kept][1:] == runs[kept][:-1]) & (np.maximum.accumulate(limits[kept])[:-1] >= keyed[kept][1:])
    starts = np.maximum.accumulate(np.where(np.append(np.zeros(min(1, len(kept)), dtype=bool), goes_on), 0, np.arange(len(kept))))
    found = np.stack([nodes[kept][starts], nodes[kept]], axis=1)
    return found[found[:, 0] != found[:, 1]]


def _families(prefixes: DataFrame, settings: Settings) -> DataFrame:
    """Edges (a, b) that connect all nodes that may be similar, through shared n-grams."""
    entries = (
        prefixes.where("n > 0").select("node", "n", "ngram").dropDuplicates(["node"])
        .select("node", "n", F.posexplode("ngram").alias("at", "ngram"))
    )
    # Similar sets of n and m n-grams share at least percent / (100 + percent) * (n + m).
    # If this is the first one they share, at most n - at are common. So m has a limit.
    most = F.floor((F.col("n") - F.col("at")) * (100 + settings.percent) / settings.percent + 1e-6) - F.col("n")
    dealt = entries.select("ngram", "n", "node", most.cast("bigint").alias("most")).repartition("ngram")

    def connect(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = np.empty((4, 0), dtype=np.int64)
        for batch in batches:
            rows = np.concatenate([held, batch[["ngram", "n", "node", "most"]].to_numpy(np.int64).T], axis=1)
            # The last n-gram's rows may go on in the next batch.
            last = np.searchsorted(rows[0], rows[0, -1]) if rows.size else 0
            yield pd.DataFrame(meetings(*rows[:, :last]), columns=["a", "b"])
            held = rows[:, last:]
            if held.shape[1] > settings.held_rows:
                # Too many to hold: all are one family, and a row that suits any size stands for them.
                yield pd.DataFrame({"a": held[2, 0], "b": held[2, 1:]})
                held = held[:, :1].copy()
                held[3] = 2**32
        yield pd.DataFrame(meetings(*held), columns=["a", "b"])

    return dealt.sortWithinPartitions("ngram", "n", "node").mapInPandas(connect, "a bigint, b bigint")


def linked(nodes: np.ndarray, sets: list[np.ndarray], sides: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """A spanning forest of the links among ``sets``; with two ``sides``, of those across."""
    sizes = np.array([len(s) for s in sets], dtype=np.int64)
    together = sizes[:, None] + sizes[None, :]
    open_ = sides[:, None] != sides[None, :] if len(np.unique(sides)) > 1 else ~np.eye(len(sets), dtype=bool)
    ranges = np.stack([np.bincount(_cells(s, 6), minlength=RANGES) for s in sets])
    bound = np.zeros_like(together)
    for column in ranges.T:
        bound += np.minimum(column[:, None], column[None, :])
    open_ &= (100 + percent) * bound >= percent * together
    rows = np.flatnonzero(open_.any(axis=1))
    if not len(rows):
        return []
    values = np.concatenate([sets[i] for i in rows])
    owners = np.repeat(np.arange(len(rows)), sizes[rows])
    order = np.argsort(values, kind="stable")
    values, owners = values[order], owners[order]
    columns = np.cumsum(np.diff(values, prepend=values[:1]) != 0)
    common = np.zeros((len(rows), len(rows)), dtype=np.int64)
    for start in range(0, int(columns[-1]) + 1, COLUMNS):
        part = slice(*np.searchsorted(columns, [start, start + COLUMNS]))
        matrix = np.zeros((len(rows), COLUMNS), dtype=np.float32)
        matrix[owners[part], columns[part] - start] = 1
        common += (matrix @ matrix.T).astype(np.int64)
    alike = open_[np.ix_(rows, rows)] & ((100 + percent) * common >= percent * together[np.ix_(rows, rows)])
    found, left = [], set(range(len(rows)))
    while left:
        waiting = [left.pop()]
        while waiting:
            i = waiting.pop()
            near = [j for j in np.flatnonzero(alike[i]).tolist() if j in left]
            left.difference_update(near)
            waiting += near
            found += [(int(nodes[rows[i]]), int(nodes[rows[j]])) for j in near]
    return found


def _links(docs: DataFrame, families: DataFrame, settings: Settings) -> DataFrame:
    """Links (a, b) between the nodes of each family, enough to connect all that are linked."""
    members = families.select("node", "root").union(families.select("root", "root").distinct())
    sized = settled(members.join(members.groupBy("root").agg(F.count("*").alias("members")), "root"))
    bit = F.pmod(F.col("node"), F.lit(2**FILTER_BITS))
    words = sized.groupBy(F.floor(bit / 32).cast("int").alias("word")).agg(
        F.bit_or(F.call_function("shiftleft", F.lit(1).cast("bigint"), (bit % 32).cast("int"))).alias("bits")
    )
    filled = np.zeros(2**FILTER_BITS // 32, dtype=np.int64)
    for word, bits in words.toLocalIterator():
        filled[word] = bits
    wanted = docs.sparkSession.sparkContext.broadcast(filled)

    def fetch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            nodes, sets = [], []
            for text in batch["text"]:
                found = ngrams(text, settings.words)
                node = node_of(found)
                at = node % 2**FILTER_BITS
                if len(found) and wanted.value[at // 32] >> (at % 32) & 1:
                    nodes.append(node)
                    sets.append(found.tobytes())
            yield pd.DataFrame({"node": nodes, "ngrams": sets})

    sets = docs.select("text").mapInPandas(fetch, "node bigint, ngrams binary").dropDuplicates(["node"])
    # A family of several blocks compares each block with itself and with every other one.
    count = F.ceil(F.col("members") / settings.block)
    own = F.pmod(F.xxhash64("node"), count)
    dealt = (
        sized.join(sets, "node")
        .withColumn("own", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("bigint"), count - 1)))
        .select("root", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"), "own", "node", "ngrams")
        .repartition("root", "low", "high")
        .sortWithinPartitions("root", "low", "high")
    )

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = (row for batch in batches for row in batch.itertuples(index=False))
        for _, block in groupby(rows, key=lambda row: (row.root, row.low, row.high)):
            block = list(block)
            found = linked(
                np.array([row.node for row in block]),
                [np.frombuffer(row.ngrams, dtype=np.uint64) for row in block],
                np.array([row.own for row in block]),
                settings.percent,
            )
            if found:
                yield pd.DataFrame(found, columns=["a", "b"])

    return dealt.mapInPandas(compare, "a bigint, b bigint")


def grouped(docs: DataFrame, key: str = "doc_id", text: str = "text", settings: Settings = Settings()) -> DataFrame:
    """One row per document: ``key``, ``n_ngrams`` and ``component``.

    Documents link when the Jaccard similarity of their sets of word n-grams reaches the
    threshold; ``component`` is the smallest key that links lead to, the document's own
    included. NULL texts and texts without words have an empty set and link with nothing.
    A text with fewer words than an n-gram has one, of all its words. Repeated rows stay,
    and a NULL key never names a component that has another. An empty table gives no rows.
    """
    docs = docs.select(F.col(key).cast("bigint").alias("key"), F.col(text).alias("text"))
    prefixes = settled(_prefixes(docs, settings))
    families = components(_families(prefixes, settings))
    roots = components(_links(docs, families, settings))
    placed = prefixes.select("key", "n", "node").join(roots, "node", "left").select(
        "key", "n", F.coalesce("root", "node").alias("root")
    )
    firsts = placed.where("n > 0").groupBy("root").agg(F.min("key").alias("first"))
    return placed.join(firsts, "root", "left").select(
        F.col("key").alias(key),
        F.col("n").alias("n_ngrams"),
        F.when(F.col("n") > 0, F.col("first")).otherwise(F.col("key")).alias("component"),
    )
