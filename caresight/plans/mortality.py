"""Mortality rates: deaths over admissions in 64-bit floating point.

A rate is NULL when admissions are 0 or NULL or deaths are NULL, and may exceed
1. Means of rates are plain (unweighted) means of the non-NULL rates, not pooled
deaths over pooled admissions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from caresight.functions import safe_ratio
from caresight.model import Tables
from caresight.plans.common import asc, described, facts, join_hospitals, join_patients, join_regions, resum, total


def _with_rate(df: DataFrame) -> DataFrame:
    return df.withColumn("mortality_rate", safe_ratio("total_deaths", "total_admissions"))


def _regional_rows(t: Tables, *extra: str) -> DataFrame:
    """Deaths and admissions per fact hospital (and ``extra`` keys), joined to the
    listed hospitals and their listed regions."""
    per_hospital = t.clinic_stats.groupBy("hospital", *extra).agg(
        total("deaths"), total("admissions")
    )
    return join_regions(join_hospitals(per_hospital, t, with_region=True), t)


def region_mortality(t: Tables) -> DataFrame:
    """Per listed region: deaths, admissions, rate and the mean of the regional rates.

    The mean is a window over the aggregated rows, one per listed region, so it
    moves at most the region list into one task. Sorted by rate descending,
    NULL last.
    """
    per_region = _with_rate(
        _regional_rows(t).groupBy("region").agg(*resum("total_deaths", "total_admissions"))
    )
    return per_region.withColumn(
        "mean_mortality_rate", F.avg("mortality_rate").over(Window.partitionBy())
    ).orderBy(F.col("mortality_rate").desc_nulls_last())


def mortality_from_totals(per_region: DataFrame) -> DataFrame:
    """Region rates and their mean from stored per-region death and admission totals."""
    return (
        _with_rate(per_region.select("region", "total_deaths", "total_admissions"))
        .withColumn("mean_mortality_rate", F.avg("mortality_rate").over(Window.partitionBy()))
        .orderBy(F.col("mortality_rate").desc_nulls_last())
    )


def hospital_mortality(t: Tables) -> DataFrame:
    """Per listed hospital: deaths, admissions, rate, and the unweighted mean rate
    of the hospitals sharing its region value (NULL regions form one group)."""
    per_hospital = t.clinic_stats.groupBy("hospital").agg(total("deaths"), total("admissions"))
    rated = _with_rate(
        join_hospitals(per_hospital, t, with_region=True).select(
            "hospital", "region", "total_deaths", "total_admissions"
        )
    )
    return rated.withColumn(
        "region_mean_rate", F.avg("mortality_rate").over(Window.partitionBy("region"))
    )


def region_period_mortality(t: Tables) -> DataFrame:
    """Monthly deaths, admissions and rate per listed region, sorted by region, period."""
    return (
        _with_rate(
            _regional_rows(t, "period")
            .groupBy("region", "period")
            .agg(*resum("total_deaths", "total_admissions"))
        )
        .orderBy(asc("region"), asc("period"))
    )


def mortality_by_age_gender(t: Tables) -> DataFrame:
    """Deaths, admissions and rate per patient age band and gender label.

    The facts are summed per patient id first; that aggregate is partitioned by
    patient id, which is also what a shuffled join with a large patient table
    needs, so the facts are shuffled once, already reduced.
    """
    per_patient = t.clinic_stats.groupBy("patient_id").agg(total("deaths"), total("admissions"))
    rows = join_patients(per_patient, t, "age_band", "gender")
    return _with_rate(
        rows.groupBy("age_band", "gender").agg(*resum("total_deaths", "total_admissions"))
    )


def case_mix_adjusted_mortality(t: Tables) -> DataFrame:
    """Per listed hospital: its deaths beside those expected for its mix of cases.

    A stratum holds the facts of one age band, gender and diagnosis description (NULL being
    a value of its own). Its deaths over its admissions, all hospitals together, are the
    rate that each hospital's admissions in it are expected to have. Strata without
    admissions have no rate and are left out, so over all hospitals expected deaths add up
    to the observed ones. A ratio above 1 means more deaths than the case mix explains.
    """
    rows = join_hospitals(facts(t, "hospital", "patient_id", "diagnosis_id", "admissions", "deaths"), t)
    rows = join_patients(rows.join(described(t), "diagnosis_id"), t, "age_band", "gender")
    stratum = ["age_band", "gender", "description_id"]
    cells = rows.groupBy("hospital", *stratum).agg(
        *(F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("admissions", "deaths"))
    )
    # At most one row per hospital shares a stratum here.
    everywhere = Window.partitionBy(*stratum)
    totals = {"all_admissions": F.sum("admissions").over(everywhere), "all_deaths": F.sum("deaths").over(everywhere)}
    rated = cells.withColumns(totals).where("all_admissions > 0")
    return rated.groupBy("hospital").agg(
        F.sum("admissions").alias("total_admissions"),
        F.sum("deaths").alias("observed_deaths"),
        F.sum(F.col("admissions") * safe_ratio("all_deaths", "all_admissions")).alias("expected_deaths"),
    ).withColumn("mortality_ratio", safe_ratio("observed_deaths", "expected_deaths"))
