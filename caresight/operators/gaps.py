"""Pairs of listed values that no fact covers.

The grid is the product of two listed dimensions, each reduced to its distinct
values first; the facts are reduced to their distinct covered pairs before the
anti join. The fact table is never part of a product: the grid is only as large
as the two dimension lists, and it is exactly the answer's upper bound.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def missing_pairs(
    left: DataFrame,
    right: DataFrame,
    covered: DataFrame,
    left_key: str,
    right_key: str,
    null_safe_right: bool = False,
    broadcast_right: bool = False,
) -> DataFrame:
    """(left value, right value) pairs from the two lists absent from ``covered``.

    ``covered`` holds the columns ``left_key`` and ``right_key``. With
    ``null_safe_right`` a NULL right value is one value of the grid and matches a
    covered NULL. ``broadcast_right`` ships the distinct right values to every
    task; pass it only for a list whose size has been checked.
    """
    right_values = right.select(right_key).distinct()
    if broadcast_right:
        right_values = F.broadcast(right_values)
    grid = left.select(left_key).distinct().crossJoin(right_values)
    served = covered.select(left_key, right_key).distinct()
    if null_safe_right:
        cond = (grid[left_key] == served[left_key]) & grid[right_key].eqNullSafe(served[right_key])
    else:
        cond = (grid[left_key] == served[left_key]) & (grid[right_key] == served[right_key])
    return grid.join(served, cond, "left_anti")
