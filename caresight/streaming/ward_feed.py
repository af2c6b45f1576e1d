"""Watching the wards' reports as they arrive: hospitals that fall silent, and daily releases.

Both jobs read a landing folder of report files as a stream. Results don't depend on the
order of the rows: a report that is delivered late counts as if it had come in time. The
clock of both is the latest time at which any counted report was received.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType, StringType, StructType, TimestampNTZType

from caresight.model import WARD_REPORTS
from caresight.operators import top1_per_group
from caresight.plans.wards import report_day
from caresight.streaming import changelog
from caresight.streaming.reports import COMPACT_EVERY, StreamPlan, finish_plan

# Reports belong to one run if less than 72 hours lie between them. Session windows join
# rows whose distance equals the gap, so the gap is a microsecond shorter.
RUN_GAP = f"{72 * 3600 * 1_000_000 - 1} microseconds"
RUNS = StructType().add("hospital", StringType()).add("first", TimestampNTZType()).add("last", TimestampNTZType())
ALERTS = StructType().add("hospital", StringType()).add("silent_since", TimestampNTZType()).add("alert_at", TimestampNTZType())
RELEASES = StructType().add("hospital", StringType()).add("day", StringType()).add("released_admissions", LongType())
FIGURES = (
    StructType().add("hospital", StringType()).add("date", DateType()).add("released_admissions", LongType())
    .add("final_admissions", LongType()).add("late_reports", LongType()).add("latest", TimestampNTZType())
)

WARD_KEYS = ["hospital", "date", "ward_id"]
REPORT = StructType().add("received_at", TimestampNTZType()).add("report_id", LongType()).add("admissions", LongType())
WARDS = (
    StructType().add("hospital", StringType()).add("date", DateType()).add("ward_id", LongType())
    .add("in_time", REPORT).add("newest", REPORT).add("late", LongType())
)


def report_stream(hospitals: DataFrame, landing: str, files_per_trigger: int | None = None) -> DataFrame:
    """The reports of listed hospitals in the files of ``landing`` that have a time of receipt."""
    reader = hospitals.sparkSession.readStream.schema(WARD_REPORTS)
    if files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    reports = reader.parquet(landing).where(F.col("received_at").isNotNull())
    return reports.join(hospitals.select("hospital"), "hospital", "left_semi")


def silences(runs: DataFrame) -> DataFrame:
    """The times of 72 hours or more between a hospital's runs of reports, and after its last."""
    clock = runs.agg(F.max("last").alias("clock"))
    following = F.lead("first").over(Window.partitionBy("hospital").orderBy("first"))
    found = runs.select(
        "hospital", F.col("last").alias("silent_since"), F.expr("last + INTERVAL 72 HOURS").alias("alert_at"), following.alias("resumed_at")
    )
    return found.crossJoin(F.broadcast(clock)).where("alert_at <= clock").drop("clock")


def silence_plan(hospitals: DataFrame, landing: str, store: str, files_per_trigger: int | None = None) -> StreamPlan:
    """Raises an alert in the first micro-batch in which a hospital has been silent for 72 hours.

    The state holds only where each run of reports begins and ends: at most one run per
    hospital and 72 hours, however many reports arrive. Each micro-batch writes all runs to
    ``<store>/runs`` and the alerts that no earlier one has raised to ``<store>/alerts``.
    A repeated micro-batch replaces its own folders, so no alert is raised twice.
    """
    spark, kept, raised = hospitals.sparkSession, os.path.join(store, "runs"), os.path.join(store, "alerts")
    runs = (
        report_stream(hospitals, landing, files_per_trigger)
        .groupBy("hospital", F.session_window("received_at", RUN_GAP))
        .agg(F.min("received_at").alias("first"), F.max("received_at").alias("last"))
        .drop("session_window")
    )

    def handle(batch: DataFrame, batch_id: int) -> None:
        changelog.write_batch(batch, kept, batch_id)
        current = spark.read.schema(RUNS).parquet(changelog.batch_folder(kept, batch_id))
        known = changelog.read_log(spark, raised, ALERTS).where(F.col(changelog.BATCH) < batch_id)
        new = silences(current).drop("resumed_at").join(known, ["hospital", "silent_since"], "left_anti")
        changelog.write_batch(new.select(*ALERTS.fieldNames()), raised, batch_id)

    def read() -> DataFrame:
        log = changelog.read_log(spark, kept, RUNS)
        latest = log.agg(F.max(changelog.BATCH)).first()[0]
        return silences(log.where(F.col(changelog.BATCH) == latest).drop(changelog.BATCH))

    return StreamPlan(runs, handle, "complete", read)


def raised_alerts(spark: SparkSession, store: str) -> DataFrame:
    """Every alert raised so far, with the micro-batch that raised it."""
    return changelog.read_log(spark, os.path.join(store, "alerts"), ALERTS)


def run_silent_hospital_alerts(
    hospitals: DataFrame, landing: str, store: str, files_per_trigger: int | None = None
) -> DataFrame:
    """Every silence so far: hospital, silent_since, alert_at and resumed_at (NULL if it lasts)."""
    return finish_plan(silence_plan(hospitals, landing, store, files_per_trigger), store)


def _merged_wards(rows: DataFrame) -> DataFrame:
    """One row per hospital, day and ward: its latest report, the latest of those in time for
    the release, and the number of late ones."""
    return rows.groupBy(*WARD_KEYS).agg(F.max("in_time").alias("in_time"), F.max("newest").alias("newest"), F.sum("late").alias("late"))


def day_figures(wards: DataFrame) -> DataFrame:
    """The figures of each hospital's day, summed over its wards."""
    return wards.groupBy("hospital", "date").agg(
        F.coalesce(F.sum("in_time.admissions"), F.lit(0)).alias("released_admissions"),
        F.coalesce(F.sum("newest.admissions"), F.lit(0)).alias("final_admissions"),
        F.sum("late").alias("late_reports"),
        F.max("newest.received_at").alias("latest"),
    )


def closed_days(figures: DataFrame) -> DataFrame:
    """The days that ended at least 72 hours before the latest report was received."""
    clock = figures.agg(F.max("latest").alias("clock"))
    closing = F.date_add("date", 4).cast("timestamp_ntz")
    return figures.crossJoin(F.broadcast(clock)).where(closing <= F.col("clock")).select(
        "hospital", F.date_format("date", "yyyy-MM-dd").alias("day"), "released_admissions", "final_admissions", "late_reports"
    )


def release_plan(hospitals: DataFrame, landing: str, store: str, files_per_trigger: int | None = None) -> StreamPlan:
    """Releases each hospital's admissions of a day 72 hours after the day has ended.

    Two reports a ward and day are kept in ``<store>/wards``, and the figures of a hospital's
    day in ``<store>/figures`` whenever they change. ``<store>/releases`` gets a day's release
    once, in the micro-batch in which the day closes; later reports leave it as it is. Only if
    a report that was received in time is delivered after the release, a corrected one follows.
    A repeated micro-batch replaces its own folders, so every report counts once.
    """
    spark, kept, published = hospitals.sparkSession, os.path.join(store, "figures"), os.path.join(store, "releases")
    keys, wards = ["hospital", "date"], os.path.join(store, "wards")
    report = F.struct("received_at", "report_id", F.coalesce("admissions", F.lit(0)).alias("admissions"))
    in_time = F.col("received_at") < F.date_add("date", 4).cast("timestamp_ntz")
    counted = (
        report_stream(hospitals, landing, files_per_trigger)
        .withColumn("date", report_day())
        .where(F.col("ward_id").isNotNull() & F.col("date").isNotNull())
        .select(*WARD_KEYS, F.when(in_time, report).alias("in_time"), report.alias("newest"), F.when(in_time, 0).otherwise(1).cast("bigint").alias("late"))
    )

    def current(up_to: int | None = None) -> DataFrame:
        return closed_days(changelog.current_rows(spark, kept, FIGURES, keys, up_to))

    def handle(batch: DataFrame, batch_id: int) -> None:
        # Every ward of the days that have new reports is written again.
        earlier = changelog.current_rows(spark, wards, WARDS, WARD_KEYS, batch_id - 1)
        earlier = earlier.join(batch.select(*keys).distinct(), keys, "left_semi").select(*WARDS.fieldNames())
        changelog.write_batch(_merged_wards(batch.unionByName(earlier)), wards, batch_id)
        changed = spark.read.schema(WARDS).parquet(changelog.batch_folder(wards, batch_id))
        changelog.write_batch(day_figures(changed), kept, batch_id)
        known = changelog.read_log(spark, published, RELEASES).where(F.col(changelog.BATCH) < batch_id)
        last = top1_per_group(known, ["hospital", "day"], [F.col(changelog.BATCH).desc()])
        new = current(batch_id).select(*RELEASES.fieldNames()).join(last, RELEASES.fieldNames(), "left_anti")
        changelog.write_batch(new, published, batch_id)
        if batch_id > 0 and batch_id % COMPACT_EVERY == 0:
            changelog.compact(spark, kept, FIGURES, keys)
            changelog.compact(spark, wards, WARDS, WARD_KEYS)

    return StreamPlan(counted, handle, "append", current)


def releases(spark: SparkSession, store: str) -> DataFrame:
    """Every release so far, with the micro-batch that published it."""
    return changelog.read_log(spark, os.path.join(store, "releases"), RELEASES)


def run_daily_admission_releases(
    hospitals: DataFrame, landing: str, store: str, files_per_trigger: int | None = None
) -> DataFrame:
    """Every closed day: what was released, what all reports add up to, and how many came late."""
    return finish_plan(release_plan(hospitals, landing, store, files_per_trigger), store)
