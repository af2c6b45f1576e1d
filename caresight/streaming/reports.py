"""Streaming versions of the regional, hospital and diagnosis summaries.

Each ``run_*`` function starts a query over the landing folder, processes every
file available (at most ``files_per_trigger`` files per micro-batch when
given), waits for it to finish and returns the current result table. Calling it again with the same
``store`` resumes from the checkpoint: files already processed are skipped and
new files are added. The final result equals the batch report over all files.

:func:`start` runs the same reports continuously instead, with a processing-time
trigger, and :func:`current` reads a running report's result table.
"""

from __future__ import annotations

import dataclasses
import os
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from caresight.model import CLINIC_STATS, FACT_COLUMNS, Tables
from caresight.operators import top1_per_group
from caresight.plans.common import asc, desc, join_diagnoses, join_hospitals, join_regions, total
from caresight.plans.incremental import QUARANTINE
from caresight.plans.quality import quarantine_reasons
from caresight.streaming import changelog


class StreamPlan(NamedTuple):
    """A streaming report: its input stream, micro-batch handler, output mode and
    a reader of its result table.

    ``large`` says that its state grows with the rows that arrive, not with a short list.
    """

    stream: DataFrame
    handle: Callable[[DataFrame, int], None]
    mode: str
    read: Callable[[], DataFrame]
    large: bool = False


# Large states are kept on the executors' disks: in their memory, where Spark keeps states
# by default, every sum would stay, in two versions, for as long as the report runs.
_STATE = "spark.sql.streaming.stateStore"
ON_DISK = {
    f"{_STATE}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    f"{_STATE}.rocksdb.changelogCheckpointing.enabled": "true",
    f"{_STATE}.rocksdb.boundedMemoryUsage": "true",
}


def fact_stream(t: Tables, landing: str, files_per_trigger: int | None = None) -> DataFrame:
    """The fact files of ``landing`` as a stream, oldest first, under the fact schema.

    ``files_per_trigger`` caps the files per micro-batch; by default each
    micro-batch takes every file that has landed since the previous one.
    """
    reader = t.spark.readStream.schema(CLINIC_STATS)
    if files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(landing)


def _paths(store: str) -> tuple[str, str]:
    return os.path.join(store, "checkpoint"), os.path.join(store, "result")


def start_plan(plan: StreamPlan, store: str, processing_time: str | None) -> StreamingQuery:
    """Starts ``plan``, for good or (without ``processing_time``) for what has arrived so far."""
    checkpoint, _ = _paths(store)
    writer = (
        plan.stream.writeStream.outputMode(plan.mode)
        .option("checkpointLocation", checkpoint)
        .foreachBatch(plan.handle)
    )
    if processing_time is None:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime=processing_time)
    # A query keeps the settings that it starts with, and a resumed one its kind of state.
    conf = plan.stream.sparkSession.conf
    unset = [key for key in ON_DISK if plan.large and conf.get(key, None) is None]
    try:
        for key in unset:
            conf.set(key, ON_DISK[key])
        return writer.start()
    finally:
        for key in unset:
            conf.unset(key)


def finish_plan(plan: StreamPlan, store: str) -> DataFrame:
    """Runs ``plan`` over all that has arrived and reads its result."""
    start_plan(plan, store, None).awaitTermination()
    return plan.read()


# Micro-batches between automatic snapshots of a change-log result table.
COMPACT_EVERY = 100


def _change_log(
    t: Tables, aggregated: DataFrame, store: str, keys: Sequence[str], large: bool = False
) -> StreamPlan:
    """An aggregation run in update mode into a change-log result table.

    Every ``COMPACT_EVERY`` micro-batches the handler also writes a snapshot of
    the current rows, so reading the result never scans more than that many
    batch folders beyond the newest snapshot.
    """
    _, result = _paths(store)
    schema = aggregated.schema

    def handle(batch: DataFrame, batch_id: int) -> None:
        changelog.write_batch(batch, result, batch_id)
        if batch_id > 0 and batch_id % COMPACT_EVERY == 0:
            changelog.compact(t.spark, result, schema, keys)

    return StreamPlan(
        aggregated, handle, "update", lambda: changelog.current_rows(t.spark, result, schema, keys), large
    )


def region_totals_plan(t: Tables, landing: str, store: str, files_per_trigger: int | None = None) -> StreamPlan:
    rows = join_regions(join_hospitals(fact_stream(t, landing, files_per_trigger), t, True), t)
    aggregated = rows.groupBy("region").agg(
        total("deaths"), total("admissions"), total("outpatient"), total("stay_days")
    )
    return _change_log(t, aggregated, store, ["region"])


def deaths_by_period_plan(t: Tables, landing: str, store: str, files_per_trigger: int | None = None) -> StreamPlan:
    rows = join_diagnoses(fact_stream(t, landing, files_per_trigger), t)
    aggregated = rows.groupBy("period", "hospital", "diagnosis").agg(total("deaths"))
    return _change_log(t, aggregated, store, ["period", "hospital", "diagnosis"], large=True)


def hospital_diagnosis_summary_plan(
    t: Tables, landing: str, store: str, files_per_trigger: int | None = None
) -> StreamPlan:
    rows = join_hospitals(join_diagnoses(fact_stream(t, landing, files_per_trigger), t), t)
    aggregated = rows.groupBy("hospital", "diagnosis").agg(
        total("admissions"),
        F.max("stay_days").alias("max_stay_days"),
        total("outpatient"),
        total("deaths"),
    )
    return _change_log(t, aggregated, store, ["hospital", "diagnosis"], large=True)


def monthly_region_admissions_plan(
    t: Tables, landing: str, store: str, files_per_trigger: int | None = None
) -> StreamPlan:
    rows = join_hospitals(fact_stream(t, landing, files_per_trigger), t, with_region=True)
    aggregated = rows.groupBy("period", "region").agg(F.avg("admissions").alias("avg_admissions"))
    return _change_log(t, aggregated, store, ["period", "region"])


def peak_death_period_plan(t: Tables, landing: str, store: str, files_per_trigger: int | None = None) -> StreamPlan:
    """Deaths per (listed hospital, period) in complete mode, a state bounded by
    the hospital list times the months; each micro-batch ranks every current
    sum and writes the leading month of every hospital."""
    _, result = _paths(store)
    rows = join_hospitals(fact_stream(t, landing, files_per_trigger), t)
    aggregated = rows.groupBy("hospital", "period").agg(total("deaths"))

    def handle(sums: DataFrame, batch_id: int) -> None:
        leaders = top1_per_group(sums, ["hospital"], [desc("total_deaths"), asc("period")])
        changelog.write_batch(leaders.select("hospital", "period", "total_deaths"), result, batch_id)

    schema = aggregated.schema
    return StreamPlan(
        aggregated,
        handle,
        "complete",
        lambda: changelog.current_rows(t.spark, result, schema, ["hospital"]),
    )


def quarantine_plan(t: Tables, landing: str, store: str, files_per_trigger: int | None = None) -> StreamPlan:
    """Row checks in append mode; each micro-batch writes its own folder in the
    clean table and in the quarantine table. Reads the quarantine table."""
    clean = os.path.join(store, "clean")
    quarantine = os.path.join(store, "quarantine")

    def handle(batch: DataFrame, batch_id: int) -> None:
        flagged = quarantine_reasons(dataclasses.replace(t, clinic_stats=batch))
        flagged = flagged.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            accepted = flagged.where(F.col("reason").isNull()).select(*FACT_COLUMNS)
            changelog.write_batch(accepted, clean, batch_id)
            changelog.write_batch(flagged.where(F.col("reason").isNotNull()), quarantine, batch_id)
        finally:
            flagged.unpersist()

    def read() -> DataFrame:
        return changelog.read_log(t.spark, quarantine, QUARANTINE).select(*QUARANTINE.fieldNames())

    return StreamPlan(fact_stream(t, landing, files_per_trigger), handle, "append", read)


PLANS: dict[str, Callable[..., StreamPlan]] = {
    "region_totals": region_totals_plan,
    "deaths_by_period": deaths_by_period_plan,
    "hospital_diagnosis_summary": hospital_diagnosis_summary_plan,
    "monthly_region_admissions": monthly_region_admissions_plan,
    "peak_death_period": peak_death_period_plan,
    "quarantine_clinic_stats": quarantine_plan,
}


def start(
    report: str,
    t: Tables,
    landing: str,
    store: str,
    processing_time: str = "1 minute",
    files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Runs streaming ``report`` continuously; returns the running query.

    Stopping the query and calling :func:`start` again with the same ``store``
    resumes from the checkpoint without losing or repeating rows.
    """
    return start_plan(PLANS[report](t, landing, store, files_per_trigger), store, processing_time)


def current(report: str, t: Tables, landing: str, store: str) -> DataFrame:
    """The current result table of streaming ``report`` kept in ``store``."""
    return PLANS[report](t, landing, store).read()


def run_region_totals(t: Tables, landing: str, store: str, files_per_trigger: int | None = None) -> DataFrame:
    """Regional totals of deaths, admissions, outpatient episodes and stay days."""
    return finish_plan(region_totals_plan(t, landing, store, files_per_trigger), store)


def run_deaths_by_period(t: Tables, landing: str, store: str, files_per_trigger: int | None = None) -> DataFrame:
    """Deaths per period, fact hospital text and diagnosis description."""
    return finish_plan(deaths_by_period_plan(t, landing, store, files_per_trigger), store)


def run_hospital_diagnosis_summary(
    t: Tables, landing: str, store: str, files_per_trigger: int | None = None
) -> DataFrame:
    """The hospital and diagnosis summary: three sums and the largest stay days."""
    return finish_plan(hospital_diagnosis_summary_plan(t, landing, store, files_per_trigger), store)


def run_monthly_region_admissions(
    t: Tables, landing: str, store: str, files_per_trigger: int | None = None
) -> DataFrame:
    """Mean admissions per fact row for each period and hospital region value."""
    return finish_plan(monthly_region_admissions_plan(t, landing, store, files_per_trigger), store)


def run_peak_death_period(t: Tables, landing: str, store: str, files_per_trigger: int | None = None) -> DataFrame:
    """For each hospital, the month with the most deaths, revised by every batch."""
    return finish_plan(peak_death_period_plan(t, landing, store, files_per_trigger), store)


def run_quarantine(
    t: Tables, landing: str, store: str, files_per_trigger: int | None = None
) -> tuple[DataFrame, DataFrame]:
    """Appends accepted rows to a clean table and the rest, with a reason, to a
    quarantine table; returns both tables (clean, quarantine).

    Each micro-batch writes its own folder in both tables, and a re-run batch
    replaces its folders, so every row lands exactly once.
    """
    quarantined = finish_plan(quarantine_plan(t, landing, store, files_per_trigger), store)
    clean = changelog.read_log(t.spark, os.path.join(store, "clean"), CLINIC_STATS)
    return clean.select(*FACT_COLUMNS), quarantined
