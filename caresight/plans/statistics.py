"""Distribution statistics of stay days per fact row (mean, lower median,
population deviation over all rows), computed from value counts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caresight.model import Tables
from caresight.operators import distribution_stats, value_counts
from caresight.plans.common import facts, join_diagnoses, join_hospitals, join_patients


def _stay_stats(rows: DataFrame, key: str, counted: bool = False) -> DataFrame:
    stats = distribution_stats(rows, [key], "stay_days", counted=counted)
    return stats.select(
        key,
        F.col("mean").alias("mean_stay_days"),
        F.col("lower_median").alias("median_stay_days"),
        F.col("stddev_over_n").alias("stddev_stay_days"),
    )


def stay_stats_by_age(t: Tables) -> DataFrame:
    """Per non-NULL age band: mean, lower median and deviation of stay days.

    The medians come from value counts, taken after the patient join: the facts hardly
    shrink by patient.
    """
    rows = join_patients(facts(t, "patient_id", "stay_days"), t).where(F.col("age_band").isNotNull())
    counts = value_counts(rows, ["age_band"], "stay_days")
    return _stay_stats(counts, "age_band", counted=True)


def stay_stats_by_hospital(t: Tables) -> DataFrame:
    """Per listed hospital: mean, lower median and deviation of stay days.

    Value counts are taken per fact hospital text first, and only those counts
    are joined to the hospital list.
    """
    counts = join_hospitals(value_counts(t.clinic_stats, ["hospital"], "stay_days"), t)
    return _stay_stats(counts, "hospital", counted=True)


def lower_median_stay_by_diagnosis(t: Tables) -> DataFrame:
    """Per diagnosis description: row count and lower median of stay days, NULL
    values taking their place first in the order.

    Value counts are taken per diagnosis id first; ids sharing a description
    are merged by adding their counts.
    """
    counts = join_diagnoses(value_counts(t.clinic_stats, ["diagnosis_id"], "stay_days"), t)
    stats = distribution_stats(counts, ["diagnosis"], "stay_days", counted=True)
    return stats.select(
        "diagnosis", F.col("n").alias("n_rows"), F.col("lower_median").alias("median_stay_days")
    )
