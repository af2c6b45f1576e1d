"""Table listings, home-page counts and dimension lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caresight.functions import ascii_like
from caresight.model import FACT_COLUMNS, Tables
from caresight.plans.common import asc


def list_patients(t: Tables) -> DataFrame:
    """Every patient with age band and gender, as stored."""
    return t.patients.select("patient_id", "age_band", "gender")


def list_periods(t: Tables) -> DataFrame:
    """Every row of the period table."""
    return t.periods.select("period")


def list_regions(t: Tables) -> DataFrame:
    """Every row of the region table."""
    return t.regions.select("region")


def list_diagnoses(t: Tables) -> DataFrame:
    """Every diagnosis with its code and description, as stored."""
    return t.diagnoses.select("diagnosis_id", "code", "diagnosis")


def list_hospitals(t: Tables) -> DataFrame:
    """Every hospital with its region, sorted by name in code point order."""
    return t.hospitals.select("hospital", "region").orderBy(asc("hospital"))


def list_clinic_stats(t: Tables) -> DataFrame:
    """The whole fact table, every stored row. Deliver it with a sink, never collect it."""
    return t.clinic_stats.select(*FACT_COLUMNS)


def table_counts(t: Tables) -> DataFrame:
    """One row with the row count of each table; counts are 0 for empty tables.

    The six counts are uncorrelated scalar subqueries over one global
    aggregate, so the result always has exactly one row.
    """

    def count_of(df: DataFrame):
        return df.select(F.count(F.lit(1))).scalar()

    return t.regions.agg(F.count(F.lit(1)).alias("n_regions")).select(
        count_of(t.periods).alias("n_periods"),
        count_of(t.clinic_stats).alias("n_clinic_stats"),
        count_of(t.patients).alias("n_patients"),
        count_of(t.diagnoses).alias("n_diagnoses"),
        count_of(t.hospitals).alias("n_hospitals"),
        F.col("n_regions"),
    )


def hospitals_per_region(t: Tables) -> DataFrame:
    """Hospitals with a non-NULL name per region value of the hospital table."""
    return t.hospitals.groupBy("region").agg(F.count("hospital").alias("n_hospitals"))


def diagnosis_search(t: Tables, pattern: str) -> DataFrame:
    """Diagnoses whose whole description matches a LIKE pattern, ASCII case ignored."""
    return t.diagnoses.select("diagnosis_id", "code", "diagnosis").where(
        ascii_like("diagnosis", pattern)
    )
