"""Forecasts of monthly figures from the years reported so far."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from caresight.functions import safe_ratio
from caresight.model import Tables
from caresight.plans.common import join_hospitals, join_regions, month_label, month_number

YEAR = 12


def _trend_weight(age: Column, years: Column) -> Column:
    """The weight of a year, ``age`` years before the latest, in next year's value of the
    straight line through all years."""
    middle = (years - 1) / 2
    spread = F.nullif(years * (years * years - 1) / 12, F.lit(0))
    return 1 / years - F.coalesce((1 + middle) * (age - middle) / spread, F.lit(0))


def forecast_region_admissions(t: Tables) -> DataFrame:
    """Expected admissions of every reported region in each of the next 12 months.

    A region's level for the coming year lies on the straight line through its yearly means;
    regions share one seasonal pattern, each calendar month's mean part of its year, since
    that of a single small region is mostly noise. Years are counted back from the latest
    month, so they are complete; months before them are left out. With less than a year
    of facts, every month is expected to equal the mean. Forecasts are never negative.
    """
    per_hospital = (
        t.clinic_stats.groupBy("hospital", month_number().alias("month"))
        .agg(F.coalesce(F.sum("admissions"), F.lit(0)).alias("admissions"))
        .where(F.col("month").isNotNull())
    )
    monthly = (
        join_regions(join_hospitals(per_hospital, t, with_region=True), t)
        .groupBy("region", "month")
        .agg(F.sum("admissions").alias("admissions"))
    )
    ends = monthly.agg(F.max("month").alias("latest"), (F.max("month") - F.min("month") + 1).alias("length"))
    years = F.greatest(F.floor(F.col("length") / YEAR), F.lit(1))
    dated = monthly.crossJoin(F.broadcast(ends.withColumn("years", years))).withColumn(
        "age", F.floor((F.col("latest") - F.col("month")) / YEAR)
    )
    used = F.when(F.col("age") < F.col("years"), F.col("admissions") * _trend_weight(F.col("age"), F.col("years")))
    levels = dated.groupBy("region", "latest", "length").agg(
        F.greatest(F.coalesce(F.sum(used), F.lit(0.0)) / F.least(F.lit(YEAR), F.col("length")), F.lit(0.0)).alias("level")
    )
    national = dated.where("age < years").groupBy("month", "age").agg(F.sum("admissions").alias("admissions"))
    part = safe_ratio("admissions", F.sum("admissions").over(Window.partitionBy("age")))
    parts = national.withColumn("part", part).groupBy((F.col("month") % YEAR).alias("season")).agg(F.sum("part").alias("part"))
    seasons = parts.select("season", (YEAR * safe_ratio("part", F.sum("part").over(Window.partitionBy()))).alias("factor"))
    ahead = levels.select("*", F.explode(F.sequence(F.lit(1), F.lit(YEAR))).alias("ahead"))
    coming = ahead.withColumn("month", F.col("latest") + F.col("ahead")).withColumn("season", F.col("month") % YEAR)
    factor = F.when(F.col("length") < YEAR, 1.0).otherwise(F.coalesce("factor", F.lit(0.0)))
    return coming.join(F.broadcast(seasons), "season", "left").select(
        "region", month_label(F.col("month")).alias("period"), (F.col("level") * factor).alias("forecast")
    )


def predict_patient_admissions(t: Tables) -> DataFrame:
    """Admissions that each patient is expected to have in the 12 months after the latest month.

    The latest year is explained from the year before it and the mean of earlier years, by
    least squares over all patients; the same weights then lead from the latest year on.
    Years are counted back from the latest month. Patients without facts count with zeros
    and get a prediction too. With less than two years of facts, each patient is expected
    to repeat the latest year. Predictions are never negative.
    """
    dated = t.clinic_stats.select("patient_id", "admissions", month_number().alias("month")).where(F.col("month").isNotNull())
    ends = dated.agg(F.max("month").alias("latest"), F.floor((F.max("month") - F.min("month") + 1) / YEAR).alias("years"))
    aged = dated.crossJoin(F.broadcast(ends)).withColumn("age", F.floor((F.col("latest") - F.col("month")) / YEAR))

    def admissions(ages: Column) -> Column:
        return F.sum(F.when(ages & (F.col("age") < F.greatest("years", F.lit(1))), F.col("admissions")))

    sums = aged.groupBy("patient_id").agg(
        admissions(F.col("age") == 0).alias("y0"), admissions(F.col("age") == 1).alias("y1"), admissions(F.col("age") > 1).alias("older")
    )
    found = t.patients.select("patient_id").join(sums, "patient_id", "left").na.fill(0, ["y0", "y1", "older"])
    known = found.crossJoin(F.broadcast(ends)).select(
        "patient_id", "years", *(F.col(name).cast("double").alias(name) for name in ("y0", "y1")),
        (F.col("older") / F.greatest(F.col("years") - 2, F.lit(1))).alias("before"),
        ((F.col("y1") + F.col("older")) / F.greatest(F.col("years") - 1, F.lit(1))).alias("before_next"),
    )
    moments = known.agg(
        F.avg("y0").alias("my"), F.avg("y1").alias("mx"), F.avg("before").alias("mz"),
        F.var_pop("y1").alias("xx"), F.var_pop("before").alias("zz"), F.covar_pop("y1", "before").alias("xz"),
        F.covar_pop("y1", "y0").alias("xy"), F.covar_pop("before", "y0").alias("zy"),
    )
    spread = F.expr("xx * zz - xz * xz")
    both = spread > 1e-9 * F.col("xx") * F.col("zz")
    weights = moments.select(
        "my", "mx", "mz",
        F.when(both, F.expr("xy * zz - zy * xz") / spread).otherwise(safe_ratio("xy", F.col("xx"))).alias("a"),
        F.when(both, F.expr("zy * xx - xy * xz") / spread).otherwise(0.0).alias("b"),
    )
    fitted = F.expr("my + coalesce(a, 0) * (y0 - mx) + b * (before_next - mz)")
    return known.crossJoin(F.broadcast(weights)).select(
        "patient_id", F.greatest(F.when(F.col("years") >= 2, fitted).otherwise(F.col("y0")), F.lit(0.0)).alias("expected_admissions")
    )
