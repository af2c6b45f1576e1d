"""Approximate nearest neighbours by largest inner product.

A forest of random-projection trees splits the vectors into small leaves. A query walks
all trees through one shared priority queue, which always opens the most promising branch
of any tree next, until it has enough leaves. Blocks of queries then meet blocks of vectors,
where the inner products with the vectors that several of a query's leaves hold are
computed exactly; the best of all blocks remain.

The trees are fitted on a bounded sample, and every vector is indexed. Vectors get one
more coordinate that makes them equally long, so that the nearest ones by distance, which
trees can find, are those with the largest inner product. Equal vectors are indexed once.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from caresight.llm.common import settled


@dataclass(frozen=True)
class Settings:
    """``sample`` bounds the vectors that trees are fitted on. Leaves hold about
    ``leaf_rows`` vectors as long as the sample can tell that many leaves apart.
    ``searched`` is the share of all trees' leaves that a query opens: the default suits
    vectors without any clusters; with clusters, far less finds as many neighbours. A
    vector is compared if at least ``votes`` of the opened leaves, each of another tree,
    hold it."""

    sample: int = 20_000
    trees: int = 24
    leaf_rows: int = 200
    searched: float = 0.04
    votes: int = 2
    block: int = 8192
    seed: int = 29


class Forest:
    """Complete binary trees of equal depth; node n has the children 2n + 1 and 2n + 2."""

    def __init__(self, sample: np.ndarray, depth: int, trees: int, seed: int):
        rng = np.random.default_rng(seed)
        self.depth, self.trees, self.inner = depth, trees, 2**depth - 1
        self.normals = np.zeros((trees, self.inner, sample.shape[1]), dtype=np.float32)
        self.cuts = np.zeros((trees, self.inner), dtype=np.float32)
        for tree in range(trees):
            members = {0: np.arange(len(sample))}
            for node in range(self.inner):
                rows = members.pop(node)
                ends = rng.choice(rows, 2) if len(rows) else [0, 0]
                normal = sample[ends[0]] - sample[ends[1]]
                if not normal.any():
                    normal = rng.normal(size=sample.shape[1]).astype(np.float32)
                normal = normal / np.linalg.norm(normal)
                heights = sample[rows] @ normal
                cut = np.median(heights) if len(rows) else 0.0
                self.normals[tree, node], self.cuts[tree, node] = normal, cut
                members[2 * node + 1], members[2 * node + 2] = rows[heights <= cut], rows[heights > cut]

    def leaves_of(self, vectors: np.ndarray) -> np.ndarray:
        """Each vector's leaf in every tree: (vectors, trees), leaves of all trees numbered on."""
        found = np.empty((len(vectors), self.trees), dtype=np.int64)
        for tree in range(self.trees):
            node = np.zeros(len(vectors), dtype=np.int64)
            for _ in range(self.depth):
                height = np.einsum("nd,nd->n", vectors, self.normals[tree, node])
                node = 2 * node + 1 + (height > self.cuts[tree, node])
            found[:, tree] = (node - self.inner) + tree * (self.inner + 1)
        return found

    def search(self, query: np.ndarray, leaves: int) -> list[int]:
        """The ``leaves`` most promising leaves of all trees together."""
        margins = self.normals @ query - self.cuts
        # Heap entries: how far the query is beyond a border at worst, tree, node.
        queue = [(-np.inf, tree, 0) for tree in range(self.trees)]
        found: list[int] = []
        while queue and len(found) < leaves:
            beyond, tree, node = heapq.heappop(queue)
            if node >= self.inner:
                found.append(node - self.inner + tree * (self.inner + 1))
                continue
            margin = float(margins[tree, node])
            heapq.heappush(queue, (max(beyond, margin), tree, 2 * node + 1))
            heapq.heappush(queue, (max(beyond, -margin), tree, 2 * node + 2))
        return found


def lifted(vectors: np.ndarray, longest: float) -> np.ndarray:
    """Vectors with one more coordinate that brings them all to the length ``longest``."""
    missing = np.sqrt(np.maximum(0, longest**2 - np.einsum("nd,nd->n", vectors, vectors)))
    return np.concatenate([vectors, missing[:, None]], axis=1).astype(np.float32)


def usable(vectors: DataFrame) -> DataFrame:
    """Rows with an id and a vector of finite numbers that isn't zero."""
    component = F.col("vector")
    bad = F.exists(component, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return vectors.where(F.col("id").isNotNull() & component.isNotNull()).where(
        ~bad & F.exists(component, lambda x: x != 0)
    )


def nearest(vectors: DataFrame, queries: DataFrame, k: int, settings: Settings = Settings()) -> DataFrame:
    """The ``k`` nearest rows found for each query: query_id, rank (from 1), id, score.

    ``vectors`` and ``queries`` have id (bigint) and vector (array of one length); a query
    is no neighbour of its own id. Score is the inner product in double precision; ties go
    to the smaller id. Vectors that are NULL, zero or hold NULL or non-finite components
    take no part, and neither do NULL ids. Of equal vectors all compete, by id. A query
    with fewer neighbours than ``k`` gets them all; an empty table gives no rows.
    """
    vectors, queries = usable(vectors.select("id", "vector")), usable(queries.select("id", "vector"))
    # No more than k + 1 equal vectors can be among a query's nearest, itself included.
    equal = Window.partitionBy("vector").orderBy("id")
    groups = settled(
        vectors.withColumn("place", F.row_number().over(equal))
        .where(F.col("place") <= k + 1)
        .groupBy("vector")
        .agg(F.sort_array(F.collect_list("id")).alias("ids"))
        .withColumn("group", F.col("ids")[0])
    )
    asked = settled(queries.join(groups.select("vector", "group"), "vector", "left").select("id", "vector", "group"))
    total, longest = groups.agg(
        F.count("*"), F.max(F.aggregate("vector", F.lit(0.0), lambda s, x: s + x.cast("double") * x))
    ).first()
    spark = vectors.sparkSession
    if not total:
        return spark.createDataFrame([], "query_id bigint, rank int, id bigint, score double")
    longest = float(np.sqrt(longest))
    sample = groups.orderBy(F.xxhash64("group", F.lit(settings.seed)), "group").limit(settings.sample).select("vector")
    fitted = lifted(np.array([row[0] for row in sample.collect()], dtype=np.float64), longest)
    depth = max(0, min(round(np.log2(total / settings.leaf_rows)), int(np.log2(len(fitted) / 16))) if total > 16 else 0)
    forest = spark.sparkContext.broadcast(Forest(fitted, depth, settings.trees, settings.seed))

    def index(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                leaves = forest.value.leaves_of(lifted(np.stack(batch["vector"]).astype(np.float64), longest))
                yield batch.assign(leaf=list(leaves))

    def route(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        opened = max(settings.trees, round(settings.searched * settings.trees * 2**depth))
        for batch in batches:
            # A query's direction alone decides; it lies in the plane without the added coordinate.
            flat = (np.append(v / np.linalg.norm(v) * longest, 0.0) for v in batch["vector"].map(np.float64))
            yield batch.assign(leaf=[forest.value.search(q, opened) for q in flat])

    def compare(own: pd.DataFrame, others: pd.DataFrame) -> pd.DataFrame:
        if not len(own) or not len(others):
            return pd.DataFrame({"query": [], "group": [], "score": []})
        vectors, names = np.stack(others["vector"]).astype(np.float64), others["group"].to_numpy()
        leaves = np.stack(others["leaf"])
        order = np.argsort(leaves, axis=None, kind="stable")
        rows, borders = order // leaves.shape[1], np.searchsorted(leaves.ravel()[order], np.arange(leaf_count + 1))
        found = []
        for query, vector, opened in zip(own["query"], own["vector"], own["leaf"]):
            held = np.concatenate([rows[borders[i] : borders[i + 1]] for i in opened])
            votes = np.bincount(held, minlength=len(vectors))
            near = np.flatnonzero(votes >= settings.votes)
            if len(near) <= k:  # too few agree to fill the ranks: those with most votes
                near = np.argsort(-votes, kind="stable")[: k + 1]
            # einsum adds up every pair in the same order, so equal vectors score alike anywhere.
            scores = np.einsum("nd,d->n", vectors[near], np.asarray(vector, dtype=np.float64))
            if len(near) > k + 1:
                # All that tie with the last place stay, so that ids can decide.
                best = scores >= np.partition(scores, len(near) - k - 1)[len(near) - k - 1]
                near, scores = near[best], scores[best]
            found.append(pd.DataFrame({"query": query, "group": names[near], "score": scores}))
        return pd.concat(found) if found else pd.DataFrame({"query": [], "group": [], "score": []})

    leaf_count = settings.trees * 2**depth
    vector = groups.schema["vector"].dataType.simpleString()
    indexed = groups.select("group", "vector").mapInPandas(index, f"group bigint, vector {vector}, leaf array<bigint>")
    distinct = asked.groupBy("vector").agg(F.min("id").alias("query"))
    routed = distinct.select("query", "vector").mapInPandas(route, f"query bigint, vector {vector}, leaf array<bigint>")
    # Every block of queries meets every block of vectors once.
    across, down = (-(-n // settings.block) for n in (total, asked.count()))

    def blocks(side: DataFrame, key: str, own: str, own_count: int, other: str, other_count: int) -> DataFrame:
        dealt = side.withColumn(own, F.pmod(F.xxhash64(key), F.lit(own_count)))
        return dealt.withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(max(1, other_count) - 1)).cast("array<bigint>")))

    queries_dealt = blocks(routed, "query", "down", max(1, down), "across", across)
    vectors_dealt = blocks(indexed, "group", "across", across, "down", down)
    pairs = (
        queries_dealt.groupBy("down", "across")
        .cogroup(vectors_dealt.groupBy("down", "across"))
        .applyInPandas(compare, "query bigint, `group` bigint, score double")
    )
    best = Window.partitionBy("query").orderBy(F.desc("score"), "id")
    rows = (
        pairs.join(groups.select("group", "ids"), "group")
        .select("query", "score", F.explode("ids").alias("id"))
        .withColumn("place", F.row_number().over(best))
        .where(F.col("place") <= k + 1)
        .drop("place")
    )
    # Queries with equal vectors share their candidates; each leaves out itself.
    sharing = asked.join(distinct, "vector").select(F.col("id").alias("query_id"), "query")
    final = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return (
        sharing.join(rows, "query")
        .where(F.col("id") != F.col("query_id"))
        .withColumn("rank", F.row_number().over(final))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", "id", "score")
    )
