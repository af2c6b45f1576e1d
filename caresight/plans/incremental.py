"""Loading and summarising the facts batch by batch, one batch per period.

These jobs keep stored tables that survive a stop: every batch is recorded once
it is applied, and a re-run only applies what is missing. Replaying a batch
never doubles it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from caresight.model import CLINIC_STATS, FACT_COLUMNS, Tables
from caresight.operators.batches import load_partitioned, merge_deltas, restate_deltas
from caresight.plans.common import facts, join_diagnoses, join_hospitals, join_regions, total
from caresight.plans.mortality import mortality_from_totals
from caresight.plans.quality import quarantine_reasons

QUARANTINE = StructType([*CLINIC_STATS.fields, StructField("reason", StringType(), True)])
_OUTCOME = StructType([*QUARANTINE.fields, StructField("outcome", StringType(), True)])


def append_clinic_stats_batches(
    t: Tables, store: str, batches_per_commit: int | None = None, load: str | None = None
) -> DataFrame:
    """Loads the fact table into ``store`` with one partition per period batch.

    Batches loaded before are replaced; a stopped load goes on if it is given the same
    ``load`` name again. Returns the stored table: exactly the fact rows with their multiplicities.
    """
    return load_partitioned(
        t.clinic_stats.select(*FACT_COLUMNS), store, "period", CLINIC_STATS, batches_per_commit, load
    )


def hospital_diagnosis_deltas(t: Tables) -> DataFrame:
    """Per period batch: the hospital and diagnosis summary of that batch's rows."""
    rows = join_hospitals(
        join_diagnoses(
            facts(t, "period", "hospital", "diagnosis_id", "admissions", "stay_days", "outpatient", "deaths"),
            t,
        ),
        t,
    )
    return rows.groupBy("period", "hospital", "diagnosis").agg(
        total("admissions"),
        F.max("stay_days").alias("max_stay_days"),
        total("outpatient"),
        total("deaths"),
    )


_SUMMARY = {
    "total_admissions": "sum",
    "max_stay_days": "max",
    "total_outpatient": "sum",
    "total_deaths": "sum",
}


def restate_hospital_diagnosis_summary(t: Tables, store: str) -> DataFrame:
    """Takes a delivery of whole months into the stored facts and their hospital and diagnosis summary.

    Every month that ``t.clinic_stats`` has rows of replaces what ``store`` held for it;
    other months stay. The summary then reflects the stored facts alone: figures that the
    source has taken back are gone, and so are pairs of hospital and diagnosis without rows.
    """
    facts_store = os.path.join(store, "facts")
    load_partitioned(t.clinic_stats.select(*FACT_COLUMNS), facts_store, "period", CLINIC_STATS)
    return restate_deltas(
        hospital_diagnosis_deltas(t),
        os.path.join(store, "hospital_diagnosis"),
        "period",
        ["hospital", "diagnosis"],
        _SUMMARY,
        source=t.clinic_stats,
    )


def merge_hospital_diagnosis_summary(
    t: Tables, store: str, batches_per_commit: int | None = None
) -> DataFrame:
    """Merges the period batches into the stored hospital and diagnosis summary.

    Totals add and ``max_stay_days`` keeps the larger value, so the stored table
    equals the summary of all rows applied so far.
    """
    return merge_deltas(
        hospital_diagnosis_deltas(t),
        store,
        "period",
        ["hospital", "diagnosis"],
        _SUMMARY,
        batches_per_commit,
        source=t.clinic_stats,
    )


def region_mortality_deltas(t: Tables) -> DataFrame:
    """Per period batch: deaths and admissions of each listed region."""
    rows = join_regions(
        join_hospitals(facts(t, "period", "hospital", "deaths", "admissions"), t, with_region=True),
        t,
    )
    return rows.groupBy("period", "region").agg(total("deaths"), total("admissions"))


def incremental_region_mortality(
    t: Tables, store: str, batches_per_commit: int | None = None
) -> DataFrame:
    """Keeps stored per-region totals current and reports regional mortality from them."""
    totals = merge_deltas(
        region_mortality_deltas(t),
        store,
        "period",
        ["region"],
        {"total_deaths": "sum", "total_admissions": "sum"},
        batches_per_commit,
        source=t.clinic_stats,
    )
    return mortality_from_totals(totals)


def split_quarantine(t: Tables, output: str) -> tuple[DataFrame, DataFrame]:
    """Writes accepted and quarantined fact rows in one pass over the facts.

    Accepted rows land in ``<output>/outcome=accepted`` (the clean table) and
    quarantined rows, with their reason, in ``<output>/outcome=quarantined``.
    Returns both tables read back: (accepted, quarantined).
    """
    spark = t.spark
    flagged = quarantine_reasons(t).withColumn(
        "outcome", F.when(F.col("reason").isNull(), "accepted").otherwise("quarantined")
    )
    flagged.write.mode("overwrite").partitionBy("outcome").parquet(output)
    stored = spark.read.schema(_OUTCOME).parquet(output)
    accepted = stored.where(F.col("outcome") == "accepted").select(*FACT_COLUMNS)
    quarantined = stored.where(F.col("outcome") == "quarantined").select(*QUARANTINE.fieldNames())
    return accepted, quarantined
