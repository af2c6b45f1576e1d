"""Estimates from the wards' preliminary daily reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DAYS_SHOWN = 14
SETTLED = 21  # days after which hardly any report is still to come
HISTORY = 42  # settled days that expectations are learned from: whole weeks


def report_day(day: str = "day") -> Column:
    """The date of a ``yyyy-MM-dd`` text; NULL for anything else."""
    return F.when(F.col(day).rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), F.col(day).try_cast("date"))


def days_after(time: str, date: str | Column) -> Column:
    """Days from the start of ``date`` to ``time``, with their fraction; no time zone matters."""
    seconds = F.hour(time) * 3600 + F.minute(time) * 60 + F.second(time)
    return F.date_diff(F.to_date(time), date) + seconds / 86400


def nowcast_region_admissions(reports: DataFrame, hospitals: DataFrame) -> DataFrame:
    """Admissions of each region on the last 14 days, as received and as expected in the end.

    A day's missing part is estimated from settled days: how much of them had been reported
    when they were as old, and what the region usually has on that weekday. The estimate is
    added to what was received, so few early reports are never blown up to a total. Without
    settled days, what was received is all that is expected.

    Reports without ward, time or valid day, and those of unlisted hospitals or hospitals
    without region, don't count; a ward's latest report of a day replaces earlier ones.
    """
    placed = hospitals.where(F.col("region").isNotNull()).select("hospital", "region")
    counted = (
        reports.where(F.col("ward_id").isNotNull() & F.col("received_at").isNotNull())
        .withColumn("date", report_day())
        .where(F.col("date").isNotNull())
        .join(placed, "hospital")
    )
    now = counted.agg(F.max("received_at").alias("now"))
    age = F.date_diff(F.to_date("now"), "date")
    recent = counted.crossJoin(F.broadcast(now)).where(age.between(1, SETTLED + HISTORY))
    latest = (
        recent.groupBy("region", "hospital", "date", "ward_id", "now")
        .agg(
            F.max(F.struct("received_at", "report_id", "admissions"))["admissions"].alias("admissions"),
            F.min("received_at").alias("first_at"),
        )
        .withColumn("admissions", F.coalesce("admissions", F.lit(0)))
        # How old the day was, in days and their fractions, when the ward first reported on it.
        .withColumn("delay", days_after("first_at", "date"))
        .withColumn("age", age)
        .withColumn("clock", days_after("now", F.to_date("now")))
    )
    settled = latest.where(F.col("age") > SETTLED)
    ages = F.explode(F.sequence(F.lit(1), F.lit(DAYS_SHOWN))).alias("age")
    arrived = F.array(*(
        F.sum(F.when(F.col("delay") <= F.col("clock") + days, F.col("admissions")).otherwise(0)) / F.nullif(F.sum("admissions"), F.lit(0))
        for days in range(1, DAYS_SHOWN + 1)
    ))
    shares = settled.agg(arrived.alias("arrived"))
    usual = settled.groupBy("region", F.weekday("date").alias("weekday")).agg((F.sum("admissions") / (HISTORY / 7)).alias("usual"))
    received = latest.where(F.col("age") <= DAYS_SHOWN).groupBy("region", "age").agg(F.sum("admissions").alias("received"))
    shown = (
        counted.select("region").distinct().crossJoin(F.broadcast(now)).select("region", "now", ages)
        .withColumn("date", F.date_sub(F.to_date("now"), F.col("age")))
        .withColumn("weekday", F.weekday("date"))
    )
    missing = (1 - F.get("arrived", F.col("age") - 1)) * F.col("usual")
    total = F.coalesce("received", F.lit(0))
    return (
        shown.join(received, ["region", "age"], "left")
        .join(usual, ["region", "weekday"], "left")
        .crossJoin(F.broadcast(shares))
        .select(
            "region", F.date_format("date", "yyyy-MM-dd").alias("day"), total.alias("received_admissions"),
            F.greatest(total + F.coalesce(missing, F.lit(0.0)), F.lit(0.0)).alias("nowcast"),
        )
    )
