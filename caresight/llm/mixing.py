"""Mixing sources to target weights by entropy balancing.

Each source gets a token target. Document rates stay as close as possible, in relative
entropy, to taking every document once, subject to each source's expected tokens
meeting its target and no rate exceeding a limit. The solution tilts rates exponentially
by document size: ``min(limit, exp(tilt * size))``, with one tilt per source that Newton
steps find on the convex dual. Rates are then rounded into whole copies.

The dual needs only how many documents of each size a source has, so texts are read
once and every Newton step aggregates that size table on the executors. One row per
source passes the driver.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from caresight.llm.common import settled, unused_name


@dataclass(frozen=True)
class Settings:
    """``share``: tokens to take against tokens there are. ``most``: largest rate of a
    document and of a source. ``weights`` repeat over the sources in code point order."""

    share: float = 1.5
    most: int = 2
    weights: tuple[float, ...] = (3.0, 1.0, 2.0)
    steps: int = 80
    tolerance: float = 1e-6
    # Documents of one source and size are rounded in this many separate parts.
    parts: int = 32
    seed: int = 23


def targets(sizes: list[int], weights: list[float], total: float, most: float) -> list[float]:
    """``total`` shared by weight; a source stops at ``most`` times its size and the excess
    is shared again among the others until none is above."""
    sizes, weights = np.array(sizes, dtype=np.float64), np.array(weights, dtype=np.float64)
    found, open_ = np.zeros(len(sizes)), np.ones(len(sizes), dtype=bool)
    while open_.any():
        shares = weights * (total - found[~open_].sum()) / weights[open_].sum()
        full = open_ & (shares >= most * sizes)
        if not full.any():
            found[open_] = shares[open_]
            break
        found[full] = most * sizes[full]
        open_ &= ~full
    return found.tolist()


def tilts(histogram: DataFrame, goals: dict[int, float], settings: Settings) -> dict[int, float]:
    """Per source, the tilt at which its expected tokens meet the goal.

    ``histogram`` has sid, size and n (documents of that size), sizes above 0. Each Newton
    step stays inside the bracket that is known to hold the solution, or halves it.
    """
    spark, top = histogram.sparkSession, float(np.log(settings.most))
    ranges = histogram.groupBy("sid").agg(F.min("size"), F.sum(F.col("n") * F.col("size"))).collect()
    brackets = {
        sid: sorted((0.0, (np.log(goals[sid] / total) if goals[sid] < total else top) / least))
        for sid, least, total in ranges
        if sid in goals
    }
    at, found = {sid: 0.0 for sid in brackets}, {}
    size = F.col("size").cast("double")
    rate, tokens = F.exp(F.least(F.col("tilt") * size, F.lit(top))), F.col("n") * size
    free = F.when(F.col("tilt") * size < top, size).otherwise(0.0)
    for _ in range(settings.steps):
        if not at:
            break
        current = spark.createDataFrame(list(at.items()), "sid int, tilt double")
        sums = histogram.join(F.broadcast(current), "sid").groupBy("sid")
        for sid, taken, slope in sums.agg(F.sum(tokens * rate), F.sum(tokens * rate * free)).collect():
            gap = goals[sid] - taken
            found[sid] = at.pop(sid)
            if abs(gap) > settings.tolerance * goals[sid]:
                brackets[sid][gap < 0] = found[sid]
                low, high = brackets[sid]
                step = found[sid] + (gap / slope if slope else np.inf)
                at[sid] = float(step if low < step < high else (low + high) / 2)
    return found


def mixed(
    docs: DataFrame,
    key: str = "doc_id",
    source: str = "source",
    size: str = "size",
    settings: Settings = Settings(),
) -> DataFrame:
    """``docs`` with ``source_size``, ``target`` (its source's) and ``copies``.

    ``size`` is a whole number of tokens, NULL counting as 0; documents without tokens
    keep one copy. A NULL source is a source of its own, last in order. Copies are whole,
    at most ``most``, and a source's tokens miss its target by about one document at most.
    Reruns agree. Columns named like the new ones are replaced.
    """
    docs = docs.drop("source_size", "target", "copies")
    spark, tokens = docs.sparkSession, F.coalesce(F.col(size), F.lit(0)).cast("bigint")
    totals = dict(docs.groupBy(F.col(source)).agg(F.sum(tokens)).collect())
    order = sorted(totals, key=lambda name: (name is None, name or ""))
    weights = [settings.weights[i % len(settings.weights)] for i in range(len(order))]
    sizes = [totals[name] for name in order]
    goals = targets(sizes, weights, settings.share * sum(sizes), settings.most)
    # One small row per source.
    sid, part, extra, rank, of = (unused_name(docs, name) for name in ("sid", "part", "extra", "rank", "of"))
    listed = spark.createDataFrame(
        [(i, *row) for i, row in enumerate(zip(order, sizes, goals))],
        f"`{sid}` int, `{of}` string, source_size bigint, target double",
    )
    units = unused_name(docs, "units")
    placed = (
        docs.join(F.broadcast(listed), F.col(source).eqNullSafe(F.col(of)), "left")
        .drop(of)
        .withColumn(units, tokens)
        .withColumn(part, F.pmod(F.xxhash64(key, F.lit(settings.seed)), F.lit(settings.parts)))
    )
    cell = [sid, units, part]
    counts = settled(placed.groupBy(*cell).agg(F.count("*").alias("n")).toDF("sid", "size", "part", "n"))
    open_ = {i: g for i, (g, n) in enumerate(zip(goals, sizes)) if 0 < g < settings.most * n}
    histogram = counts.where("size > 0").groupBy("sid", "size").agg(F.sum("n").alias("n"))
    found = tilts(settled(histogram), open_, settings) if open_ else {}
    # Sources taken as often as allowed have no finite tilt: every document is at the limit.
    tilted = spark.createDataFrame(
        [(i, found.get(i, 1e3 if n else 0.0)) for i, n in enumerate(sizes)], "sid int, tilt double"
    )
    rate = F.exp(F.least(F.col("tilt") * F.col("size"), F.lit(float(np.log(settings.most)))))
    # Fractions add up along a source's sizes, and a document more is taken wherever the sum
    # passes a whole number; neighbours in size make up for each other's rounding.
    along = Window.partitionBy("sid").orderBy("size", "part").rowsBetween(Window.unboundedPreceding, 0)
    fraction = F.col("n") * (F.col("rate") - F.floor("rate"))
    passed = F.floor(F.sum(fraction).over(along) + 0.5)
    before = F.floor(F.sum(fraction).over(along) - fraction + 0.5)
    rounded = (
        counts.join(F.broadcast(tilted), "sid")
        .withColumn("rate", F.round(rate, 12))
        .select("sid", "size", "part", F.floor("rate").alias("copies"), (passed - before).alias("extra"))
        .toDF(*cell, "copies", extra)
    )
    drawn = Window.partitionBy(*cell).orderBy(F.xxhash64(key, F.lit(settings.seed + 1)), key)
    return (
        placed.withColumn(rank, F.row_number().over(drawn))
        .join(rounded, cell)
        .withColumn("copies", F.col("copies") + (F.col(rank) <= F.col(extra)).cast("bigint"))
        .drop(*cell, extra, rank)
    )
