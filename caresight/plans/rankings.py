"""Top row per group and rankings.

Ties are broken deterministically: the smallest period, gender, patient id,
hospital name or age band wins, NULL counting as smallest, and a NULL total
ranks below every number.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caresight.model import FACT_COLUMNS, Tables
from caresight.operators import number_within, top1_per_group
from caresight.plans.common import (
    asc,
    cohort_totals,
    desc,
    facts,
    join_diagnoses,
    join_hospitals,
    join_patients,
    join_regions,
    remax,
    resum,
    total,
)
from caresight.plans.summaries import diagnosis_age_counts


def mean_admissions(t: Tables):
    """Mean of the non-NULL admissions of the whole fact table, as a scalar subquery."""
    return t.clinic_stats.select(F.avg("admissions")).scalar()


def above_mean_admission_rows(t: Tables) -> DataFrame:
    """Every fact row, unchanged, whose admissions exceed the whole table's mean."""
    return t.clinic_stats.select(*FACT_COLUMNS).where(F.col("admissions") > mean_admissions(t))


def peak_admissions_by_age(t: Tables) -> DataFrame:
    """Per diagnosis description and age band: the largest single-row admissions and
    that row's patient gender (smallest gender among ties). Sorted by age band.

    The row holding a group's maximum belongs to the gender with the largest
    maximum, so maxima are taken per (description, age band, gender) first and the
    ranking sees one row per gender.
    """
    per_gender = join_diagnoses(cohort_totals(t), t).groupBy("diagnosis", "age_band", "gender").agg(
        *remax("max_admissions")
    )
    top = top1_per_group(
        per_gender, ["diagnosis", "age_band"], [desc("max_admissions"), asc("gender")]
    )
    return top.select("diagnosis", "gender", "max_admissions", "age_band").orderBy(asc("age_band"))


def top_patient_per_diagnosis(t: Tables) -> DataFrame:
    """Per diagnosis description, the fact row with the most admissions among rows
    above the whole table's mean (smallest patient id among ties).

    Every task keeps only its best row of a description before the shuffle. Sorted
    by age band, then diagnosis.
    """
    above = facts(t, "patient_id", "diagnosis_id", "admissions").where(F.col("admissions") > mean_admissions(t))
    rows = join_diagnoses(join_patients(above, t), t)
    top = top1_per_group(rows, ["diagnosis"], [desc("admissions"), asc("patient_id")])
    return top.select("patient_id", "diagnosis", "age_band", "admissions").orderBy(
        asc("age_band"), asc("diagnosis")
    )


def peak_death_period(t: Tables) -> DataFrame:
    """For each listed hospital, the period with the most deaths and that total."""
    per_period = join_hospitals(
        t.clinic_stats.groupBy("hospital", "period").agg(total("deaths")), t
    )
    return top1_per_group(per_period, ["hospital"], [desc("total_deaths"), asc("period")]).select(
        "hospital", "period", "total_deaths"
    )


def modal_age_band(t: Tables) -> DataFrame:
    """For each diagnosis description, the age band with the most fact rows.

    Sorted by occurrences ascending.
    """
    counts = diagnosis_age_counts(t)
    return (
        top1_per_group(counts, ["diagnosis"], [desc("occurrences"), asc("age_band")])
        .select("diagnosis", "age_band", "occurrences")
        .orderBy(asc("occurrences"))
    )


def top_hospital_per_diagnosis(t: Tables) -> DataFrame:
    """For each diagnosis description, the listed hospital with the most admissions."""
    per_id = t.clinic_stats.groupBy("hospital", "diagnosis_id").agg(total("admissions"))
    per_pair = (
        join_hospitals(join_diagnoses(per_id, t), t)
        .groupBy("diagnosis", "hospital")
        .agg(*resum("total_admissions"))
    )
    return top1_per_group(
        per_pair, ["diagnosis"], [desc("total_admissions"), asc("hospital")]
    ).select("diagnosis", "hospital", "total_admissions")


def peak_admission_period_by_region(t: Tables) -> DataFrame:
    """For each listed region, the month with the most admissions and its total."""
    per_hospital = t.clinic_stats.groupBy("hospital", "period").agg(total("admissions"))
    rows = join_regions(join_hospitals(per_hospital, t, with_region=True), t)
    per_period = rows.groupBy("region", "period").agg(*resum("total_admissions"))
    return top1_per_group(
        per_period, ["region"], [desc("total_admissions"), asc("period")]
    ).select("region", "period", "total_admissions")


def hospital_rank_in_region(t: Tables) -> DataFrame:
    """Listed hospitals numbered within their region value by total admissions,
    largest first (NULL last), ties broken by name; no gaps."""
    per_hospital = join_hospitals(
        t.clinic_stats.groupBy("hospital").agg(total("admissions")), t, with_region=True
    )
    return number_within(
        per_hospital, ["region"], [desc("total_admissions"), asc("hospital")], "rank_in_region"
    ).select("region", "hospital", "total_admissions", "rank_in_region")
