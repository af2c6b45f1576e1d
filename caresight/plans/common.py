"""Joins of the fact table to its dimensions, shared by the reports.

Every join is an inner equi-join on the key the fact refers to; a NULL key never
matches. Dimensions are projected to the columns a report needs before the join
and broadcast when :meth:`Tables.lookup` has proven them small.

Where a report groups by dimension attributes (a region, a description), it
first aggregates the facts by the fact keys that determine them (hospital text,
diagnosis id), joins the dimensions to that much smaller aggregate, and merges
the partial sums, maxima and counts. Sums, maxima and counts decompose this way
exactly, and an inner join drops the same groups before or after aggregating.
The map side of the fact scan then does nothing but partial aggregation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from caresight.model import Tables


def facts(t: Tables, *columns: str) -> DataFrame:
    """The fact table, pruned to ``columns`` so the scan reads only those."""
    return t.clinic_stats.select(*columns)


# Fact rows that one task may hold in memory when hardly any of them share a key.
ROWS_PER_TASK = 1_000_000


def dealt_facts(t: Tables, keys: Sequence[str], *columns: str) -> DataFrame:
    """The facts' ``columns``, dealt to tasks by ``keys`` before anything is aggregated.

    Where few facts share a key, summing them where they are read saves nothing, and a task
    would keep its whole input split in memory. Here the tasks become more as the table
    grows, not larger. The rows are only counted for that, which reads no column.
    """
    rows, parts = facts(t, *columns), -(-t.clinic_stats.count() // ROWS_PER_TASK)
    if parts <= int(t.spark.conf.get("spark.sql.shuffle.partitions")):
        return rows.repartition(*keys)
    return rows.repartition(parts, *keys)


def join_hospitals(df: DataFrame, t: Tables, with_region: bool = False) -> DataFrame:
    """Keeps facts whose hospital text is listed; adds the hospital's region on request."""
    cols = ("hospital", "region") if with_region else ("hospital",)
    return df.join(t.lookup("hospitals", *cols), "hospital")


def join_regions(df: DataFrame, t: Tables) -> DataFrame:
    """Keeps rows whose ``region`` value is listed in ``regions``."""
    return df.join(t.lookup("regions", "region"), "region")


def join_diagnoses(df: DataFrame, t: Tables, *columns: str) -> DataFrame:
    """Adds diagnosis columns (the description by default) by diagnosis id."""
    cols = columns or ("diagnosis",)
    return df.join(t.lookup("diagnoses", "diagnosis_id", *cols), "diagnosis_id")


def join_patients(df: DataFrame, t: Tables, *columns: str) -> DataFrame:
    """Adds patient columns (the age band by default) by patient id."""
    cols = columns or ("age_band",)
    return df.join(t.lookup("patients", "patient_id", *cols), "patient_id")


def cohort_totals(t: Tables) -> DataFrame:
    """Per diagnosis id and the age band and gender of listed patients: fact rows, rows with an
    outpatient value, total and largest admissions.

    This takes few rows however many facts there are, but the facts may have to be shuffled to
    their patients. So reports that run together share one result through ``t.cohorts``.
    """
    if t.cohorts is not None:
        return t.cohorts
    rows = join_patients(facts(t, "patient_id", "diagnosis_id", "outpatient", "admissions"), t, "age_band", "gender")
    return rows.groupBy("diagnosis_id", "age_band", "gender").agg(
        F.count(F.lit(1)).alias("occurrences"),
        F.count("outpatient").alias("outpatient_rows"),
        total("admissions"),
        F.max("admissions").alias("max_admissions"),
    )


def total(column: str, name: str | None = None) -> Column:
    """Sum that skips NULLs and is NULL when every value is NULL."""
    return F.sum(column).alias(name or f"total_{column}")


def asc(column: str) -> Column:
    return F.col(column).asc_nulls_first()


def desc(column: str) -> Column:
    return F.col(column).desc_nulls_last()


def resum(*names: str) -> list[Column]:
    """Merges partial sums (or partial row counts) computed per fact key."""
    return [F.sum(n).alias(n) for n in names]


def remax(*names: str) -> list[Column]:
    """Merges partial maxima computed per fact key."""
    return [F.max(n).alias(n) for n in names]


def described(t: Tables, named: bool = False) -> DataFrame:
    """Every diagnosis id with the smallest id that has the same description.

    Grouping facts by that number moves 8 bytes a row where the description could take
    hundreds; :func:`descriptions` gives the text back. NULL descriptions share one number,
    or are left out if only those ``named`` are asked for.
    """
    same = Window.partitionBy("diagnosis")
    listed = t.diagnoses.where(F.col("diagnosis").isNotNull()) if named else t.diagnoses
    ids = listed.select("diagnosis_id", F.min("diagnosis_id").over(same).alias("description_id"))
    return F.broadcast(ids) if t.is_small("diagnoses") else ids


def descriptions(t: Tables) -> DataFrame:
    """The text behind each ``description_id`` of :func:`described`."""
    names = t.diagnoses.groupBy("diagnosis").agg(F.min("diagnosis_id").alias("description_id"))
    return F.broadcast(names) if t.is_small("diagnoses") else names


def month_number(period: str = "period") -> Column:
    """Months since year 0 of a ``yyyy-MM`` text; NULL for anything else."""
    text = F.col(period)
    month = F.substring(text, 1, 4).try_cast("int") * 12 + F.substring(text, 6, 2).try_cast("int") - 1
    return F.when(text.rlike(r"^[0-9]{4}-(0[1-9]|1[0-2])\z"), month)


def month_label(number: Column) -> Column:
    """The ``yyyy-MM`` text of a month number."""
    return F.format_string("%04d-%02d", F.floor(number / 12), number % 12 + 1)
