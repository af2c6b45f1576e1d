"""Approximate distinct counts, quantiles and heavy hitters for very large fact tables.

Distinct patients come from Spark's mergeable HyperLogLog sketch: each task
builds a sketch per group and only the sketches are shuffled, so memory per
group is fixed however many rows the group holds. Stay days are whole numbers,
so their quantiles are read exactly from value counts (one row per distinct
value of a group), which meets any rank tolerance and is no larger than a
high-accuracy quantile sketch.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caresight.model import Tables
from caresight.operators import lower_quantiles, value_counts
from caresight.plans.common import (
    facts,
    join_diagnoses,
    join_hospitals,
    join_patients,
    join_regions,
)

# Binary logarithm of the sketch's registers. The reports promise 5% per group; this
# setting has a standard error below 1% and counts small groups exactly in practice.
SKETCH_BITS = 14


def _distinct_patients() -> Column:
    return F.hll_sketch_estimate(F.hll_sketch_agg("patient_id", F.lit(SKETCH_BITS))).alias("approx_patients")


def approx_distinct_patients_by_hospital(t: Tables) -> DataFrame:
    """Estimated distinct non-NULL patient ids per listed hospital."""
    per_hospital = t.clinic_stats.groupBy("hospital").agg(
        _distinct_patients()
    )
    return join_hospitals(per_hospital, t).select("hospital", "approx_patients")


def approx_distinct_patients_by_region_period(t: Tables) -> DataFrame:
    """Estimated distinct non-NULL patient ids per listed region and month."""
    rows = join_regions(join_hospitals(facts(t, "hospital", "period", "patient_id"), t, True), t)
    return rows.groupBy("region", "period").agg(
        _distinct_patients()
    )


def approx_median_stay_by_age(t: Tables) -> DataFrame:
    """Median of the non-NULL stay days per non-NULL age band, within 1% in rank.

    Stay days are whole numbers, so the value counts per age band are compact, and
    the lower median is read from their running counts. The answer is exact, which
    is within any rank tolerance.
    Age bands whose rows all have NULL stay days get NULL.
    """
    rows = join_patients(facts(t, "patient_id", "stay_days"), t).where(F.col("age_band").isNotNull())
    counts = value_counts(rows, ["age_band"], "stay_days")
    return lower_quantiles(counts, ["age_band"], "stay_days", {"approx_median": 0.5})


def approx_stay_quantiles_by_diagnosis(t: Tables) -> DataFrame:
    """50th, 90th and 99th percentiles of non-NULL stay days per diagnosis
    description, within 1% in rank.

    Value counts are taken per diagnosis id, merged per description and read
    with one running-count window per description, which holds one row per
    distinct stay-days value. The quantiles are exact, which is within any rank
    tolerance, and ordered p50 <= p90 <= p99. Descriptions whose rows all have
    NULL stay days get NULLs.
    """
    counts = join_diagnoses(value_counts(t.clinic_stats, ["diagnosis_id"], "stay_days"), t)
    quantiles = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    return lower_quantiles(counts, ["diagnosis"], "stay_days", quantiles)


def heavy_hitter_diagnoses(t: Tables, share: float = 0.01) -> DataFrame:
    """Diagnosis ids holding at least ``share`` of all fact rows, with row counts.

    The counts are exact: a partial aggregation per task keeps one counter per
    id, so a hot id costs no more than a cold one, and the total row count is
    an uncorrelated scalar subquery computed once.
    """
    n_rows = t.clinic_stats.select(F.count(F.lit(1))).scalar()
    return (
        t.clinic_stats.where(F.col("diagnosis_id").isNotNull())
        .groupBy("diagnosis_id")
        .agg(F.count(F.lit(1)).alias("approx_rows"))
        .where(F.col("approx_rows") >= F.lit(share) * n_rows)
    )
