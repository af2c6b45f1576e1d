"""Mean, lower median and deviation of a value per group, from value counts.

The rows are first reduced to one count per (group, value) with a partial
(map-side) aggregation; all statistics are then computed from those counts. The
window that finds the median holds one row per distinct value of a group, so a
group with billions of rows still needs only as much memory as it has distinct
values.

Definitions, with ``n`` the group's row count including NULL values:

* ``mean``: mean of the non-NULL values.
* ``lower_median``: sort the ``n`` values ascending with NULLs first and take
  the one at 1-based position ``(n + 1) div 2``; NULL when that position holds a
  NULL. It is always one of the values, never an average of two.
* ``stddev_over_n``: square root of the summed squared deviations of the
  non-NULL values from ``mean``, divided by ``n`` (not by ``n - 1``).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def value_counts(df: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Rows per (group, value), NULL values included, as column ``c``."""
    return df.groupBy(*keys, value).agg(F.count(F.lit(1)).alias("c"))


def distribution_stats(
    df: DataFrame, keys: Sequence[str], value: str, counted: bool = False
) -> DataFrame:
    """Returns ``keys``, ``n``, ``mean``, ``lower_median`` and ``stddev_over_n`` per group.

    With ``counted``, ``df`` already holds value counts in a column ``c`` (as
    from :func:`value_counts`, possibly with several rows per value, which are
    added up).
    """
    keys = list(keys)
    x = F.col(value)
    if counted:
        counts = df.groupBy(*keys, value).agg(F.sum("c").alias("c"))
    else:
        counts = value_counts(df, keys, value)

    group = Window.partitionBy(*keys)
    running = group.orderBy(x.asc_nulls_first()).rowsBetween(Window.unboundedPreceding, 0)
    c = F.col("c")
    with_totals = (
        counts.withColumn("n", F.sum(c).over(group))
        .withColumn("m", F.sum(F.when(x.isNotNull(), c)).over(group))
        .withColumn("sx", F.sum(c * x).over(group))
        .withColumn("upto", F.sum(c).over(running))
    )
    mean = F.col("sx").cast("double") / F.col("m").cast("double")
    middle = F.call_function("div", F.col("n") + F.lit(1), F.lit(2))
    at_middle = (F.col("upto") - c < middle) & (middle <= F.col("upto"))
    deviation = x.cast("double") - mean
    return with_totals.groupBy(*keys).agg(
        F.first("n").alias("n"),
        F.first(mean).alias("mean"),
        F.max(F.when(at_middle, x)).alias("lower_median"),
        F.sqrt(F.sum(c.cast("double") * deviation * deviation) / F.first("n")).alias(
            "stddev_over_n"
        ),
    )


def lower_quantiles(
    counts: DataFrame, keys: Sequence[str], value: str, quantiles: dict[str, float]
) -> DataFrame:
    """Lower quantiles of the non-NULL values per group, from value counts.

    ``counts`` holds ``keys``, ``value`` and a count ``c`` (several rows per value
    are added up). For each ``name: q`` of ``quantiles``, with ``m`` the group's
    non-NULL count, the result is the smallest value whose running count
    reaches ``ceil(q * m)`` (at least 1): fewer than ``q * m`` values are
    smaller and at least ``q * m`` are smaller or equal. A group without
    non-NULL values gets NULL. All quantiles come from one window pass.
    """
    keys = list(keys)
    x = F.col(value)
    per_value = counts.groupBy(*keys, value).agg(F.sum("c").alias("c"))
    counted = F.when(x.isNotNull(), F.col("c"))
    group = Window.partitionBy(*keys)
    running = group.orderBy(x.asc_nulls_last()).rowsBetween(Window.unboundedPreceding, 0)
    ranked = per_value.withColumn("m", F.sum(counted).over(group)).withColumn(
        "upto", F.sum(counted).over(running)
    )

    def reached(q: float):
        return F.col("upto") >= F.greatest(F.ceil(F.col("m") * F.lit(q)), F.lit(1))

    return ranked.groupBy(*keys).agg(
        *[F.min(F.when(reached(q), x)).alias(name) for name, q in quantiles.items()]
    )


def lower_quantile(counts: DataFrame, keys: Sequence[str], value: str, q: float) -> DataFrame:
    """:func:`lower_quantiles` for one ``q``, as column ``quantile``."""
    return lower_quantiles(counts, keys, value, {"quantile": q})


def lower_median(df: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """``keys`` and ``lower_median``: the value at position ``(n + 1) div 2`` of the
    group's values sorted with NULLs first (NULL when that position holds one)."""
    return distribution_stats(df, keys, value).select(*keys, "lower_median")


def population_stddev(df: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """``keys`` and ``stddev_over_n``: the root of the summed squared deviations of
    the non-NULL values from their mean, divided by all ``n`` rows of the group."""
    return distribution_stats(df, keys, value).select(*keys, "stddev_over_n")
