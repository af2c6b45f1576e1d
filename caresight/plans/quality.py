"""Data-quality checks on the fact table and key health of the dimensions.

Key lookups compare exactly: text keys that differ in case or trailing blanks
are different keys. Fact keys are checked against the distinct non-NULL keys
of their dimension, so a dimension with repeated keys never multiplies fact
rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caresight.model import DIMENSION_KEYS, FACT_COLUMNS, MEASURES, Tables
from caresight.plans.common import asc, dealt_facts
from caresight.workspace import shared_root

# Fact column checked against each dimension, in reporting order.
FACT_KEYS = (
    ("period", "periods"),
    ("patient_id", "patients"),
    ("diagnosis_id", "diagnoses"),
    ("hospital", "hospitals"),
)

# Names of the fact checks, in reporting order.
CHECK_NAMES = (
    "null_period",
    "null_patient_id",
    "null_diagnosis_id",
    "null_hospital",
    "unknown_period",
    "unknown_patient_id",
    "unknown_diagnosis_id",
    "unknown_hospital",
    "null_measure",
    "repeated_row",
)

# Quarantine reasons; a row gets the first one that applies.
QUARANTINE_REASONS = (
    "null_patient_id",
    "unknown_patient_id",
    "null_diagnosis_id",
    "unknown_diagnosis_id",
    "null_hospital",
    "unknown_hospital",
)


# Tasks that fact rows with a NULL key are spread over when a join shuffles them.
NULL_PARTS = 256


def key_value_counts(t: Tables) -> DataFrame:
    """Fact rows per (key column, non-NULL value), values written as text.

    One pass over the facts: each row yields up to four entries, counted with a
    partial aggregation, so a value held by a third of the rows is one counter
    per task.
    """
    entries = F.array(
        *[
            F.struct(F.lit(c).alias("key_column"), F.col(c).cast("string").alias("value"))
            for c, _ in FACT_KEYS
        ]
    )
    return (
        t.clinic_stats.select(F.inline(entries))
        .where(F.col("value").isNotNull())
        .groupBy("key_column", "value")
        .agg(F.count(F.lit(1)).alias("n_rows"))
    )


def listed_key_values(t: Tables) -> DataFrame:
    """Every non-NULL dimension key as (key column of the facts, value as text)."""
    listed = None
    for column, dimension in FACT_KEYS:
        key = DIMENSION_KEYS[dimension]
        values = t.table(dimension).select(
            F.lit(column).alias("key_column"), F.col(key).cast("string").alias("value")
        ).where(F.col("value").isNotNull())
        listed = values if listed is None else listed.unionByName(values)
    return listed.distinct()


def orphan_fact_keys(t: Tables) -> DataFrame:
    """Each non-NULL fact key value missing from its dimension, with its row count.

    Rows are counted per key value first; only those distinct values meet the
    dimension keys, in an anti join. Ids compare as their decimal text, which
    is exact for 64-bit integers.
    """
    return key_value_counts(t).join(listed_key_values(t), ["key_column", "value"], "left_anti")


def validate_clinic_stats(t: Tables) -> DataFrame:
    """One row per check with the number of fact rows failing it.

    NULL and measure checks come from one global aggregate; the unknown-key
    checks add up the row counts of :func:`orphan_fact_keys`; ``repeated_row``
    is the row count minus the distinct row count (NULL equal to NULL). No fact
    row is joined to a dimension.
    """
    distinct_rows = t.clinic_stats.select(*FACT_COLUMNS).distinct().select(F.count(F.lit(1))).scalar()
    any_null_measure = F.lit(False)
    for m in MEASURES:
        any_null_measure = any_null_measure | F.col(m).isNull()
    row_checks = ["null_period", "null_patient_id", "null_diagnosis_id", "null_hospital"]
    row_checks += ["null_measure", "repeated_row"]
    wide = t.clinic_stats.agg(
        *[F.count_if(F.col(c).isNull()).alias(f"null_{c}") for c, _ in FACT_KEYS],
        F.count_if(any_null_measure).alias("null_measure"),
        (F.count(F.lit(1)) - distinct_rows).alias("repeated_row"),
    )
    per_row = wide.unpivot([], row_checks, "check_name", "n_rows")

    unknown = orphan_fact_keys(t).groupBy("key_column").agg(F.sum("n_rows").alias("n_rows"))
    names = t.spark.createDataFrame(
        [(c, f"unknown_{c}") for c, _ in FACT_KEYS], "key_column string, check_name string"
    )
    per_key = names.join(unknown, "key_column", "left").select(
        "check_name", F.coalesce("n_rows", F.lit(0)).alias("n_rows")
    )
    return per_row.unionByName(per_key).select(
        "check_name", F.col("n_rows").cast("long").alias("n_rows")
    )


def _unlisted_keys(t: Tables, column: str, dimension: str) -> DataFrame:
    """The distinct fact keys that ``dimension`` lacks, computed once and stored."""
    used = t.clinic_stats.select(column).where(F.col(column).isNotNull()).distinct()
    shared_root(t.spark)  # sets a folder in local mode when none is configured
    return used.join(t.table(dimension).select(F.col(DIMENSION_KEYS[dimension]).alias(column)), column, "left_anti").checkpoint()


def _flag_listed(t: Tables, rows: DataFrame, column: str, dimension: str) -> DataFrame:
    """Adds ``<column>__listed`` to fact rows.

    A small dimension's keys are broadcast. Of a large one, those keys are that the facts
    use but the dimension lacks, if they are few: so only keys are moved, not the facts.
    Otherwise the dimension's keys are dealt to tasks together with the facts, and each task
    looks its facts up in a hash table of its keys: so the facts are moved once, but never
    sorted. NULL keys, which match nothing, are spread over many tasks by a second part of
    the join key.
    """
    flag, key = f"{column}__listed", DIMENSION_KEYS[dimension]
    if not t.is_small(dimension):
        unlisted = _unlisted_keys(t, column, dimension)
        if unlisted.count() <= t.broadcast_row_limit:
            found = rows.join(F.broadcast(unlisted.withColumn(flag, F.lit(False))), column, "left")
            return found.withColumn(flag, F.coalesce(flag, F.col(column).isNotNull()))
    spread = F.when(F.col(column).isNull(), F.pmod(F.xxhash64(*FACT_COLUMNS), F.lit(NULL_PARTS))).otherwise(0)
    known = t.table(dimension).select(key).where(F.col(key).isNotNull()).distinct()
    # As one struct, both parts stay in the key by which rows are dealt.
    known = known.select(F.struct(F.col(key).alias("key"), F.lit(0).cast("bigint").alias("part")).alias("__key"))
    known = F.broadcast(known) if t.is_small(dimension) else known.hint("shuffle_hash")
    return (
        rows.withColumn("__key", F.struct(F.col(column).alias("key"), spread.cast("bigint").alias("part")))
        .join(known.withColumn(flag, F.lit(True)), "__key", "left")
        .withColumn(flag, F.coalesce(F.col(flag), F.lit(False)))
        .drop("__key")
    )


def quarantine_reasons(t: Tables) -> DataFrame:
    """The fact rows with ``reason``: the first failed key test, NULL when accepted.

    A row is accepted when patient id, diagnosis id and hospital are non-NULL
    and each is listed in its dimension; period and measures are not checked.
    """
    flagged = t.clinic_stats.select(*FACT_COLUMNS)
    for column, dimension in FACT_KEYS:
        if column != "period":
            flagged = _flag_listed(t, flagged, column, dimension)
    reason = F.lit(None).cast("string")
    for column in ("hospital", "diagnosis_id", "patient_id"):
        reason = (
            F.when(F.col(column).isNull(), F.lit(f"null_{column}"))
            .when(~F.col(f"{column}__listed"), F.lit(f"unknown_{column}"))
            .otherwise(reason)
        )
    return flagged.select(*FACT_COLUMNS, reason.alias("reason"))


def quarantined_rows(t: Tables) -> DataFrame:
    """Rows that fail a key test, eight columns unchanged plus ``reason``."""
    return quarantine_reasons(t).where(F.col("reason").isNotNull())


def accepted_rows(t: Tables) -> DataFrame:
    """Rows that pass every key test, eight columns unchanged."""
    return quarantine_reasons(t).where(F.col("reason").isNull()).select(*FACT_COLUMNS)


def duplicate_fact_rows(t: Tables) -> DataFrame:
    """Every set of two or more fact rows equal in all eight columns, with its size.

    Few rows have a copy, so they are counted only after equal ones have come together.
    """
    return (
        dealt_facts(t, FACT_COLUMNS, *FACT_COLUMNS)
        .groupBy(*FACT_COLUMNS)
        .agg(F.count(F.lit(1)).alias("n_copies"))
        .where(F.col("n_copies") > 1)
    )


def dimension_key_checks(t: Tables) -> DataFrame:
    """Rows, NULL keys and repeated non-NULL keys of each dimension table."""
    checks = None
    for name, key in DIMENSION_KEYS.items():
        row = t.table(name).agg(
            F.lit(name).alias("table_name"),
            F.count(F.lit(1)).alias("n_rows"),
            F.count_if(F.col(key).isNull()).alias("n_null_keys"),
            (F.count(key) - F.count_distinct(key)).alias("n_repeated_keys"),
        )
        checks = row if checks is None else checks.unionByName(row)
    return checks


def period_coverage(t: Tables) -> DataFrame:
    """Every non-NULL month listed or present in the facts, with its fact row count
    and whether it is listed. Sorted by period."""
    listed = t.periods.select("period").where(F.col("period").isNotNull()).distinct()
    listed = listed.withColumn("listed", F.lit(True))
    counts = (
        t.clinic_stats.where(F.col("period").isNotNull())
        .groupBy("period")
        .agg(F.count(F.lit(1)).alias("n_rows"))
    )
    return (
        listed.join(counts, "period", "full")
        .select(
            "period",
            F.coalesce("listed", F.lit(False)).alias("listed"),
            F.coalesce("n_rows", F.lit(0)).cast("long").alias("n_rows"),
        )
        .orderBy(asc("period"))
    )


def _spelling(name: str) -> Column:
    """A name in capitals and without outer spaces; accented letters keep their accents.

    Capitals also unite small letters that have two forms, or two letters as their capital.
    """
    return F.upper(F.trim(name))


def repaired_hospital_names(t: Tables) -> DataFrame:
    """The fact rows with hospital names restored to their listed form, and ``reported_hospital``
    as stored.

    A name that is listed exactly stays. Another one becomes the only listed name that
    agrees with it but for case and outer spaces; if none or several agree, it stays too.
    Repairing the result again changes nothing.
    """
    spellings = (
        t.hospitals.where(F.col("hospital").isNotNull())
        .groupBy(_spelling("hospital").alias("spelling"))
        .agg(F.collect_set("hospital").alias("listed"))
    )
    # The facts stay where they are as long as the hospital list is small.
    rows = t.clinic_stats.select(*FACT_COLUMNS, _spelling("hospital").alias("spelling"))
    found = rows.join(F.broadcast(spellings) if t.is_small("hospitals") else spellings, "spelling", "left")
    only = F.when(~F.array_contains("listed", F.col("hospital")) & (F.size("listed") == 1), F.col("listed")[0])
    repaired = {"reported_hospital": F.col("hospital"), "hospital": F.coalesce(only, "hospital")}
    return found.withColumns(repaired).select(*FACT_COLUMNS, "reported_hospital")
