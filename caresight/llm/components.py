"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caresight.llm.common import settled


def _stars(edges: DataFrame, larger_only: bool) -> DataFrame:
    """Ties every node's neighbours to the smallest of them (or to the node itself).

    With ``larger_only`` that is done for the neighbours above the node; otherwise for the
    node and its neighbours below. Both keep the components as they are.
    """
    both = edges if not larger_only else edges.union(edges.select("b", "a"))
    least = both.groupBy("a").agg(F.min("b").alias("least")).withColumn("least", F.least("least", "a"))
    joined = both.join(least, "a")
    if larger_only:
        tied = joined.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        tied = joined.select(F.col("b").alias("a"), F.col("least").alias("b")).union(
            least.select("a", F.col("least").alias("b"))
        )
    return tied.where("a != b").distinct()


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node that it is connected to, for all nodes of
    ``edges`` (columns a and b, bigint) but the roots themselves.

    Alternates two star operations until every node points at its root; the number of
    turns grows with the logarithm of the number of nodes, also for long chains.
    """
    current = settled(
        edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    )
    mark = F.struct(F.count("*"), F.bit_xor(F.xxhash64("a", "b")))
    before, now = None, current.agg(mark).first()[0]
    while now != before:
        current = settled(_stars(_stars(current, larger_only=True), larger_only=False))
        before, now = now, current.agg(mark).first()[0]
    return current.select(F.col("a").alias("node"), F.col("b").alias("root"))
