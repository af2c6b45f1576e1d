"""Trends and reporting coverage over time.

Month order is text order of the ``yyyy-MM`` labels. Windows here run over
aggregated rows of one hospital or one region at a time (at most one row per
month or per age band), never over raw fact rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from caresight.functions import safe_ratio
from caresight.model import Tables
from caresight.plans.common import (
    asc,
    facts,
    join_diagnoses,
    join_hospitals,
    join_patients,
    join_regions,
    resum,
    total,
)


def hospital_month_over_month(t: Tables) -> DataFrame:
    """Per listed hospital and reported month: admissions, the hospital's previous
    reported month and its admissions, and the change between the two.

    Rows with a NULL period have no place in a sequence of months and are left
    out. The first month of a hospital has no previous month. Sorted by
    hospital, then period.
    """
    monthly = (
        join_hospitals(facts(t, "hospital", "period", "admissions"), t)
        .where(F.col("period").isNotNull())
        .groupBy("hospital", "period")
        .agg(total("admissions"))
    )
    previous = Window.partitionBy("hospital").orderBy("period")
    return (
        monthly.withColumn("previous_period", F.lag("period").over(previous))
        .withColumn("previous_admissions", F.lag("total_admissions").over(previous))
        .withColumn("change", F.col("total_admissions") - F.col("previous_admissions"))
        .orderBy(asc("hospital"), asc("period"))
    )


def region_age_mix(t: Tables) -> DataFrame:
    """Per listed region and patient age band: admissions, deaths, and the band's
    share of the region's admissions (NULL when the region has none)."""
    columns = ("hospital", "patient_id", "admissions", "deaths")
    rows = join_patients(join_regions(join_hospitals(t.clinic_stats.select(*columns), t, True), t), t)
    per_band = rows.groupBy("region", "age_band").agg(total("admissions"), total("deaths"))
    region_total = F.sum("total_admissions").over(Window.partitionBy("region"))
    return per_band.withColumn("admission_share", safe_ratio(F.col("total_admissions"), region_total))


def diagnosis_mix_shift(t: Tables, from_year: str, to_year: str) -> DataFrame:
    """Per listed hospital and diagnosis description: its share of the hospital's
    admissions in two years and the change between them, to spot shifts in case mix.

    A share is NULL where the hospital has no admissions in that year.
    """
    year = F.substring("period", 1, 4)
    per_id = (
        t.clinic_stats.where(year.isin(from_year, to_year))
        .groupBy("hospital", "diagnosis_id")
        .agg(
            F.sum(F.when(year == from_year, F.col("admissions"))).alias("from_admissions"),
            F.sum(F.when(year == to_year, F.col("admissions"))).alias("to_admissions"),
        )
    )
    counts = ("from_admissions", "to_admissions")
    rows = (
        join_diagnoses(join_hospitals(per_id, t), t)
        .groupBy("hospital", "diagnosis")
        .agg(*(F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in counts))
    )
    of_hospital = Window.partitionBy("hospital")
    shares = (safe_ratio(F.col(c), F.sum(c).over(of_hospital)) for c in counts)
    return (
        rows.withColumns(dict(zip(("from_share", "to_share"), shares)))
        .withColumn("share_change", F.col("to_share") - F.col("from_share"))
    )


def _month_number(period: Column) -> Column:
    year = F.substring(period, 1, 4).try_cast("int")
    month = F.substring(period, 6, 2).try_cast("int")
    return F.when(F.length(period) == 7, year * 12 + month - 1)


def reporting_completeness(t: Tables) -> DataFrame:
    """Per listed hospital: how many listed months carry at least one of its fact
    rows, that count over the number of listed months, and the longest run of
    consecutive calendar months, among listed months, with no fact row.

    The grid is the listed hospitals times the listed months (each distinct);
    facts are reduced to distinct (hospital, month) pairs before the join.
    """
    hospitals = t.hospitals.select("hospital").where(F.col("hospital").isNotNull()).distinct()
    periods = t.periods.select("period").where(F.col("period").isNotNull()).distinct()
    if t.is_small("periods"):
        periods = F.broadcast(periods)
    reported = (
        facts(t, "hospital", "period")
        .where(F.col("period").isNotNull())
        .distinct()
        .withColumn("reported", F.lit(True))
    )
    grid = hospitals.crossJoin(periods).join(reported, ["hospital", "period"], "left")
    grid = grid.withColumn("reported", F.coalesce("reported", F.lit(False)))

    # Islands of missing months: consecutive months share month - position.
    missing = grid.where(~F.col("reported")).withColumn("m", _month_number(F.col("period")))
    missing = missing.where(F.col("m").isNotNull())
    position = F.row_number().over(Window.partitionBy("hospital").orderBy("m"))
    runs = (
        missing.withColumn("island", F.col("m") - position)
        .groupBy("hospital", "island")
        .agg(F.count(F.lit(1)).alias("run"))
        .groupBy("hospital")
        .agg(F.max("run").alias("longest_gap"))
    )
    coverage = grid.groupBy("hospital").agg(
        F.count(F.lit(1)).alias("n_listed_periods"),
        F.count_if("reported").alias("n_reported_periods"),
    )
    return (
        coverage.join(runs, "hospital", "left")
        .select(
            "hospital",
            "n_listed_periods",
            "n_reported_periods",
            safe_ratio("n_reported_periods", "n_listed_periods").alias("completeness"),
            F.coalesce("longest_gap", F.lit(0)).cast("long").alias("longest_gap"),
        )
    )


def diagnosis_seasonality(t: Tables) -> DataFrame:
    """Per diagnosis description and calendar month of the year (``01``-``12``): the
    mean over years of that month's total admissions, and the number of
    (year, month) periods behind the mean.

    Months come from periods of the form ``yyyy-MM``; other and NULL periods
    are left out. Monthly totals are summed per diagnosis id and period first.
    """
    per_id = (
        t.clinic_stats.where(F.length("period") == 7)
        .groupBy("diagnosis_id", "period")
        .agg(total("admissions"))
    )
    monthly = (
        join_diagnoses(per_id, t)
        .groupBy("diagnosis", "period")
        .agg(*resum("total_admissions"))
        .withColumn("month", F.substring("period", 6, 2))
    )
    return monthly.groupBy("diagnosis", "month").agg(
        F.avg("total_admissions").alias("mean_admissions"),
        F.count("total_admissions").alias("n_periods"),
    )


# Months further than this many standard deviations from their hospital's mean
# are reported as outliers.
OUTLIER_DEVIATIONS = 3.0


def hospital_outlier_months(t: Tables, deviations: float = OUTLIER_DEVIATIONS) -> DataFrame:
    """Hospital months whose admissions lie more than ``deviations`` population
    standard deviations from the hospital's own mean monthly admissions.

    The mean and deviation are taken over the hospital's reported months with
    non-NULL totals (NULL periods excluded), with a window per hospital over its
    monthly totals. Sorted by hospital, then period.
    """
    monthly = (
        join_hospitals(t.clinic_stats.groupBy("hospital", "period").agg(total("admissions")), t)
        .where(F.col("period").isNotNull() & F.col("total_admissions").isNotNull())
    )
    hospital = Window.partitionBy("hospital")
    scored = (
        monthly.withColumn("mean_admissions", F.avg("total_admissions").over(hospital))
        .withColumn("stddev_admissions", F.stddev_pop("total_admissions").over(hospital))
        .withColumn(
            "z_score",
            (F.col("total_admissions") - F.col("mean_admissions"))
            / F.nullif(F.col("stddev_admissions"), F.lit(0.0)),
        )
    )
    return scored.where(F.abs("z_score") > deviations).orderBy(asc("hospital"), asc("period"))


def returning_patients_by_region(t: Tables) -> DataFrame:
    """Per listed region and month: distinct patients seen there that month, and
    how many of them were also seen in the region in the previous calendar
    month, a simple measure of patients who keep coming back.

    Facts are first reduced to distinct (hospital, patient, month); the window
    that finds each patient's previous month runs per (region, patient) over at
    most one row per month. Rows with a NULL patient id or a period not of the
    form ``yyyy-MM`` are left out.
    """
    visits = (
        t.clinic_stats.where(F.col("patient_id").isNotNull() & (F.length("period") == 7))
        .select("hospital", "patient_id", "period")
        .distinct()
    )
    per_region = (
        join_regions(join_hospitals(visits, t, with_region=True), t)
        .select("region", "patient_id", "period")
        .distinct()
        .withColumn("m", _month_number(F.col("period")))
        .where(F.col("m").isNotNull())
    )
    previous = Window.partitionBy("region", "patient_id").orderBy("m")
    flagged = per_region.withColumn(
        "is_returning", F.coalesce(F.lag("m").over(previous) == F.col("m") - 1, F.lit(False))
    )
    return flagged.groupBy("region", "period").agg(
        F.count(F.lit(1)).alias("n_patients"),
        F.count_if("is_returning").alias("n_returning"),
    )
