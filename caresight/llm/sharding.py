"""A uniform shuffle into shards of exact sizes, in two exchanges.

Rows are dealt into blocks by hash and counted. The communication matrix, drawn from
the hypergeometric law, says how many rows each block sends to each cell (a slot range
of a shard) so that every cell fills exactly, with the probabilities that a uniform
permutation of all rows would give. A random order within each block picks the rows that
go to each cell; a second one within each cell gives the slots. Only the block counts
and the matrix, both of fixed size, pass the driver.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from caresight.llm.common import unused_name


@dataclass(frozen=True)
class Settings:
    """More ``blocks`` and ``cells_per_shard`` mean smaller sorts and a larger matrix."""

    blocks: int = 256
    cells_per_shard: int = 32
    seed: int = 17


def hypergeometric(rng: np.random.Generator, good: int, bad: int, drawn: int) -> int:
    """How many of ``drawn`` rows, taken without replacement, are among the ``good`` ones.

    Inverts the distribution summed outwards from its mode, which works at any size;
    numpy's own generator stops at a billion rows.
    """
    low, high = max(0, drawn - bad), min(good, drawn)
    if low == high:
        return low
    total = good + bad
    mode = min(high, max(low, (drawn + 1) * (good + 1) // (total + 2)))
    spread = (drawn * (good / total) * (bad / total)) ** 0.5
    reach = int(12 * spread + 40)
    k = np.arange(max(low, mode - reach), min(high, mode + reach) + 1, dtype=np.float64)
    steps = np.log((good - k[:-1]) * (drawn - k[:-1])) - np.log((k[:-1] + 1) * (bad - drawn + k[:-1] + 1))
    logs = np.concatenate([[0.0], np.cumsum(steps)])
    weights = np.cumsum(np.exp(logs - logs.max()))
    return int(k[np.searchsorted(weights, rng.random() * weights[-1], side="right")])


def communication_matrix(rng: np.random.Generator, blocks: list[int], cells: list[int]) -> np.ndarray:
    """Rows from each block to each cell; its margins are exactly ``blocks`` and ``cells``."""
    room = list(cells)
    matrix = np.zeros((len(blocks), len(cells)), dtype=np.int64)
    for b, size in enumerate(blocks):
        left, others = size, sum(room)
        for c, space in enumerate(room):
            others -= space
            sent = hypergeometric(rng, space, others, left) if left else 0
            matrix[b, c] = sent
            room[c] -= sent
            left -= sent
    return matrix


def even_parts(total: int, parts: int) -> list[int]:
    """``total`` in whole parts that differ by one at most, larger ones first."""
    return [total // parts + (i < total % parts) for i in range(parts)]


def shuffled(docs: DataFrame, shards: int, keys: list[str], settings: Settings = Settings()) -> DataFrame:
    """``docs`` with ``shard`` (0 to shards - 1) and ``slot`` (gapless from 0 in each shard).

    Shard sizes differ by one row at most. Every row takes part, also with NULL keys or
    repeated; the result depends on the rows' ``keys`` and the seed, not on how the table
    is partitioned (rows with equal keys may swap places). Existing columns named
    ``shard`` or ``slot`` are replaced. An empty table stays empty.
    """
    docs = docs.drop("shard", "slot")
    block, place, cell, ends = (unused_name(docs, name) for name in ("block", "place", "cell", "ends"))

    def drawn(step: int):
        return F.xxhash64(*keys, F.lit(settings.seed + step))

    dealt = docs.withColumn(block, F.pmod(drawn(0), F.lit(settings.blocks)).cast("int"))
    counted = dict(dealt.groupBy(block).count().collect())
    sizes = [counted.get(b, 0) for b in range(settings.blocks)]
    cells = [
        size
        for shard in even_parts(sum(sizes), shards)
        for size in even_parts(shard, settings.cells_per_shard)
    ]
    matrix = communication_matrix(np.random.default_rng(settings.seed), sizes, cells)
    # A block's rows in random order: the first ones go to cell 0, the next to cell 1, and so on.
    borders = docs.sparkSession.createDataFrame(
        [(b, row) for b, row in enumerate(np.cumsum(matrix, axis=1).tolist())],
        f"`{block}` int, `{ends}` array<bigint>",
    )
    starts = np.cumsum(cells).reshape(shards, -1) - np.array(cells).reshape(shards, -1)
    starts = (starts - starts[:, :1]).ravel().tolist()
    in_block = Window.partitionBy(block).orderBy(drawn(1), *keys)
    in_cell = Window.partitionBy(cell).orderBy(drawn(2), *keys)
    return (
        dealt.withColumn(place, F.row_number().over(in_block))
        .join(F.broadcast(borders), block)
        .withColumn(cell, F.size(F.filter(ends, lambda end: end < F.col(place))))
        .drop(block, ends)
        .withColumn(place, F.row_number().over(in_cell) - 1)
        .withColumn("shard", F.floor(F.col(cell) / settings.cells_per_shard).cast("int"))
        .withColumn("slot", F.get(F.lit(starts).cast("array<bigint>"), F.col(cell)) + F.col(place))
        .drop(place, cell)
    )
