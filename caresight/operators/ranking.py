"""Top row per group and gap-free numbering within groups.

Both use ``row_number`` over a window partitioned by the group keys. For the
top row, Spark plans a partial ``WindowGroupLimit`` before the shuffle, so each
task forwards at most one row per group and a hot group never lands whole in
one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_RANK = "__rank"


def number_within(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column], name: str
) -> DataFrame:
    """Adds ``name``: 1, 2, 3, ... within each group of ``keys`` following ``order``.

    ``order`` must be a total order inside a group for the numbering to be
    deterministic; put a unique tie-breaker last.
    """
    window = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(name, F.row_number().over(window).cast("long"))


def top1_per_group(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Keeps the first row of each group of ``keys`` under ``order``.

    NULL group keys form groups of their own. Ties beyond ``order`` are broken
    arbitrarily, so callers end ``order`` with their tie-break columns.
    """
    window = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(_RANK, F.row_number().over(window)).where(F.col(_RANK) == 1).drop(_RANK)
