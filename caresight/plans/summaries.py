"""Grouped totals of the four measures by hospital, diagnosis, region and period.

Sums skip NULLs and are NULL only when every value is NULL; repeated fact rows
count each time. Diagnoses are grouped by description, so ids that share a
description merge, except in :func:`diagnosis_code_totals`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from caresight.functions import ascii_like, int_div, safe_ratio
from caresight.model import Tables
from caresight.plans.common import (
    asc,
    cohort_totals,
    dealt_facts,
    facts,
    join_diagnoses,
    join_hospitals,
    join_patients,
    join_regions,
    remax,
    resum,
    total,
)

_SUMMARY_MEASURES = ("admissions", "stay_days", "outpatient", "deaths")
_SUMMARY_COLUMNS = ("total_admissions", "max_stay_days", "total_outpatient", "total_deaths")


def _per_hospital_and_id(t: Tables, rows: DataFrame | None = None) -> DataFrame:
    """Partial summary per fact hospital text and diagnosis id (of ``rows``, by
    default all facts)."""
    rows = t.clinic_stats if rows is None else rows
    return rows.groupBy("hospital", "diagnosis_id").agg(
        total("admissions"),
        F.max("stay_days").alias("max_stay_days"),
        total("outpatient"),
        total("deaths"),
    )


def _summary_rows(t: Tables, hospitals: DataFrame | None = None) -> DataFrame:
    """Partial summaries joined to descriptions and to the (given) hospitals."""
    rows = join_diagnoses(_per_hospital_and_id(t), t)
    if hospitals is None:
        return join_hospitals(rows, t)
    return rows.join(hospitals, "hospital")


def _merged_summary():
    return [
        *resum("total_admissions"),
        *remax("max_stay_days"),
        *resum("total_outpatient", "total_deaths"),
    ]


def hospital_diagnosis_summary(t: Tables) -> DataFrame:
    """Per hospital and diagnosis description: admissions, outpatient and deaths
    totals and the largest single-row stay days, sorted by hospital, diagnosis."""
    return (
        _summary_rows(t)
        .groupBy("hospital", "diagnosis")
        .agg(*_merged_summary())
        .orderBy(asc("hospital"), asc("diagnosis"))
    )


def hospital_diagnosis_variety(t: Tables) -> DataFrame:
    """The hospital and diagnosis summary plus the number of distinct diagnosis ids
    merged under each description."""
    return (
        _summary_rows(t)
        .groupBy("hospital", "diagnosis")
        .agg(F.count_distinct("diagnosis_id").alias("n_diagnosis_ids"), *_merged_summary())
        .orderBy(asc("hospital"), asc("diagnosis"))
    )


def matching_hospitals(t: Tables, pattern: str) -> DataFrame:
    """Hospital rows whose whole name matches ``pattern`` (ASCII case ignored)."""
    return t.hospitals.select("hospital", "region").where(ascii_like("hospital", pattern))


def hospital_profile(t: Tables, pattern: str) -> DataFrame:
    """The hospital and diagnosis summary for hospitals whose name matches ``pattern``.

    Several matching hospitals stay separate rows. Sorted by diagnosis, hospital.
    The pattern filters the small hospital list, and the facts are narrowed to
    the matching names before anything is aggregated.
    """
    matches = matching_hospitals(t, pattern).select("hospital")
    if t.is_small("hospitals"):
        matches = F.broadcast(matches)
    matching_facts = facts(t, "hospital", "diagnosis_id", *_SUMMARY_MEASURES).join(
        matches, "hospital"
    )
    rows = join_diagnoses(_per_hospital_and_id(t, matching_facts), t)
    return (
        rows.groupBy("hospital", "diagnosis")
        .agg(*_merged_summary())
        .orderBy(asc("diagnosis"), asc("hospital"))
    )


def hospital_region(t: Tables, pattern: str) -> DataFrame:
    """Region of the matching hospital with the smallest name; no row without a match."""
    return matching_hospitals(t, pattern).orderBy(asc("hospital")).limit(1).select("region")


def hospital_page(t: Tables, pattern: str) -> DataFrame:
    """The whole hospital page: :func:`hospital_profile` rows with the page's region
    (that of :func:`hospital_region`) beside every row."""
    page_region = hospital_region(t, pattern).scalar()
    return (
        hospital_profile(t, pattern)
        .withColumn("page_region", page_region)
        .orderBy(asc("diagnosis"), asc("hospital"))
    )


def region_totals(t: Tables) -> DataFrame:
    """Per listed region: totals of deaths, admissions, outpatient and stay days.

    Sorted by deaths descending (NULL last), then the other totals ascending.
    """
    per_hospital = t.clinic_stats.groupBy("hospital").agg(
        total("deaths"), total("admissions"), total("outpatient"), total("stay_days")
    )
    rows = join_regions(join_hospitals(per_hospital, t, with_region=True), t)
    return (
        rows.groupBy("region")
        .agg(*resum("total_deaths", "total_admissions", "total_outpatient", "total_stay_days"))
        .orderBy(
            F.col("total_deaths").desc_nulls_last(),
            asc("total_admissions"),
            asc("total_outpatient"),
            asc("total_stay_days"),
        )
    )


def deaths_by_period(t: Tables) -> DataFrame:
    """Deaths per period, fact hospital text and diagnosis description.

    Hospitals are not joined, so unlisted names and NULL form groups. Sorted by
    hospital, diagnosis, period.
    """
    rows = join_diagnoses(facts(t, "period", "hospital", "diagnosis_id", "deaths"), t)
    return (
        rows.groupBy("period", "hospital", "diagnosis")
        .agg(total("deaths"))
        .orderBy(asc("hospital"), asc("diagnosis"), asc("period"))
    )


def period_totals(t: Tables) -> DataFrame:
    """National monthly row count and totals of the four measures, facts alone."""
    return (
        t.clinic_stats.groupBy("period")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            total("admissions"),
            total("stay_days"),
            total("outpatient"),
            total("deaths"),
        )
        .orderBy(asc("period"))
    )


def diagnosis_code_totals(t: Tables) -> DataFrame:
    """Per diagnosis id with code and description: row count and four totals.

    The facts are aggregated by id first and the small result is joined to
    ``diagnoses``, which gives the same rows as joining first.
    """
    per_id = t.clinic_stats.groupBy("diagnosis_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        total("admissions"),
        total("stay_days"),
        total("outpatient"),
        total("deaths"),
    )
    return join_diagnoses(per_id, t, "code", "diagnosis").select(
        "diagnosis_id",
        "code",
        "diagnosis",
        "n_rows",
        "total_admissions",
        "total_stay_days",
        "total_outpatient",
        "total_deaths",
    )


def average_stay_by_diagnosis(t: Tables) -> DataFrame:
    """Per diagnosis description: total admissions, total stay days and their
    integer quotient (stay days per admission, truncated)."""
    per_id = t.clinic_stats.groupBy("diagnosis_id").agg(total("admissions"), total("stay_days"))
    return (
        join_diagnoses(per_id, t)
        .groupBy("diagnosis")
        .agg(*resum("total_admissions", "total_stay_days"))
        .withColumn("avg_stay_days", int_div("total_stay_days", "total_admissions"))
    )


def diagnosis_age_counts(t: Tables) -> DataFrame:
    """Fact rows per diagnosis description and patient age band."""
    return join_diagnoses(cohort_totals(t), t).groupBy("diagnosis", "age_band").agg(*resum("occurrences"))


def monthly_region_admissions(t: Tables) -> DataFrame:
    """Mean admissions per fact row for each period and hospital region value.

    The mean is rebuilt from partial sums and counts of non-NULL admissions per
    period and hospital. Sorted by period, mean, region.
    """
    per_hospital = t.clinic_stats.groupBy("period", "hospital").agg(
        F.sum("admissions").alias("sum_admissions"), F.count("admissions").alias("n_admissions")
    )
    return (
        join_hospitals(per_hospital, t, with_region=True)
        .groupBy("period", "region")
        .agg(*resum("sum_admissions", "n_admissions"))
        .select(
            "period", "region", safe_ratio("sum_admissions", "n_admissions").alias("avg_admissions")
        )
        .orderBy(asc("period"), asc("avg_admissions"), asc("region"))
    )


def yearly_deaths_by_hospital(t: Tables) -> DataFrame:
    """Deaths and admissions per listed hospital and calendar year (first four
    characters of the period). Sorted by hospital, year."""
    per_year = (
        t.clinic_stats.withColumn("year", F.substring("period", 1, 4))
        .groupBy("hospital", "year")
        .agg(total("deaths"), total("admissions"))
    )
    return join_hospitals(per_year, t).orderBy(asc("hospital"), asc("year"))


def hospital_scorecard(t: Tables) -> DataFrame:
    """One row per listed hospital with facts: activity totals, distinct patients
    and diagnosis ids, mortality rate and whole stay days per admission.

    The facts are summed per hospital text and patient, then per hospital; diagnosis ids are
    counted apart, since counting both as distinct values at once would multiply the rows.
    The listed hospitals and their regions are joined to one row per hospital.
    """
    columns = ("hospital", "patient_id", *_SUMMARY_MEASURES)
    per_patient = dealt_facts(t, ["hospital", "patient_id"], *columns).groupBy("hospital", "patient_id").agg(
        F.count(F.lit(1)).alias("n_rows"), *[total(m) for m in _SUMMARY_MEASURES]
    )
    per_hospital = per_patient.groupBy("hospital").agg(
        F.count("patient_id").alias("n_patients"), *resum("n_rows", *[f"total_{m}" for m in _SUMMARY_MEASURES])
    )
    ids = facts(t, "hospital", "diagnosis_id").distinct()
    per_hospital = per_hospital.join(
        ids.groupBy("hospital").agg(F.count("diagnosis_id").alias("n_diagnosis_ids")), "hospital"
    )
    return (
        join_hospitals(per_hospital, t, with_region=True)
        .select(
            "hospital",
            "region",
            "n_rows",
            "n_patients",
            "n_diagnosis_ids",
            "total_admissions",
            "total_stay_days",
            "total_outpatient",
            "total_deaths",
        )
        .withColumn("mortality_rate", safe_ratio("total_deaths", "total_admissions"))
        .withColumn("avg_stay_days", int_div("total_stay_days", "total_admissions"))
    )


def patient_activity_summary(t: Tables) -> DataFrame:
    """Per listed patient with facts: row count, distinct hospital texts and months,
    and totals of admissions, stay days and deaths.

    The facts are dealt by patient id once, as they are. A patient's few hospitals and
    months are collected as sets, since counting both as distinct values would multiply
    the rows. Facts without a patient id match no patient.
    """
    columns = ("patient_id", "hospital", "period", "admissions", "stay_days", "deaths")
    rows = dealt_facts(t, ["patient_id"], *columns).where(F.col("patient_id").isNotNull())
    per_patient = rows.groupBy("patient_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.size(F.collect_set("hospital")).cast("long").alias("n_hospitals"),
        F.size(F.collect_set("period")).cast("long").alias("n_periods"),
        total("admissions"),
        total("stay_days"),
        total("deaths"),
    )
    return join_patients(per_patient, t, "age_band", "gender").select(
        "patient_id",
        "age_band",
        "gender",
        "n_rows",
        "n_hospitals",
        "n_periods",
        "total_admissions",
        "total_stay_days",
        "total_deaths",
    )


def distinct_patients_by_hospital_period(t: Tables) -> DataFrame:
    """Exact distinct patient ids and row count per listed hospital and month."""
    per_pair = t.clinic_stats.groupBy("hospital", "period").agg(
        F.count_distinct("patient_id").alias("n_patients"), F.count(F.lit(1)).alias("n_rows")
    )
    return join_hospitals(per_pair, t).select("hospital", "period", "n_patients", "n_rows")


def region_diagnosis_share(t: Tables) -> DataFrame:
    """Admissions per listed region and diagnosis description, and each one's share
    of its region's admissions.

    The share's denominator is a window over the aggregated rows of one region,
    which holds at most one row per description.
    """
    per_pair = t.clinic_stats.groupBy("hospital", "diagnosis_id").agg(total("admissions"))
    rows = join_diagnoses(join_regions(join_hospitals(per_pair, t, with_region=True), t), t)
    per_region = rows.groupBy("region", "diagnosis").agg(*resum("total_admissions"))
    region_sum = F.sum("total_admissions").over(Window.partitionBy("region"))
    return per_region.withColumn("share", safe_ratio(F.col("total_admissions"), region_sum))
