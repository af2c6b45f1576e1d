"""Reusable relational operators the reports are built from."""

from caresight.operators.distribution import (
    distribution_stats,
    lower_median,
    lower_quantile,
    lower_quantiles,
    population_stddev,
    value_counts,
)
from caresight.operators.gaps import missing_pairs
from caresight.operators.ranking import number_within, top1_per_group

__all__ = [
    "distribution_stats",
    "lower_median",
    "lower_quantile",
    "lower_quantiles",
    "missing_pairs",
    "number_within",
    "population_stddev",
    "top1_per_group",
    "value_counts",
]
