"""Cohort filters, ratios and coverage gaps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caresight.functions import int_div
from caresight.model import Tables
from caresight.operators import missing_pairs
from caresight.plans.common import (
    asc,
    cohort_totals,
    described,
    descriptions,
    facts,
    join_diagnoses,
    join_hospitals,
    join_patients,
    resum,
    total,
)


def outpatient_admission_ratio(t: Tables) -> DataFrame:
    """Per diagnosis description and age band: rows with an outpatient value, total
    admissions and their integer quotient (NULL at zero admissions).

    Sorted by age band, outpatient rows, then admissions descending.
    """
    return (
        join_diagnoses(cohort_totals(t), t)
        .groupBy("diagnosis", "age_band")
        .agg(*resum("outpatient_rows", "total_admissions"))
        .withColumn("ratio", int_div("outpatient_rows", "total_admissions"))
        .orderBy(
            asc("age_band"), asc("outpatient_rows"), F.col("total_admissions").desc_nulls_last()
        )
    )


def outpatient_dominant_cohorts(t: Tables) -> DataFrame:
    """(age band, diagnosis, hospital) groups with more distinct patients than rows
    carrying admissions above 0.

    Patients are joined first: the facts hardly shrink by patient, so aggregating
    them by patient beforehand would only add a shuffle. Descriptions, which can be long,
    are added to the groups that are left.
    """
    columns = ("patient_id", "diagnosis_id", "hospital", "admissions")
    rows = join_hospitals(join_patients(facts(t, *columns), t).join(described(t), "diagnosis_id"), t)
    return (
        rows.groupBy("age_band", "description_id", "hospital")
        .agg(
            F.count_distinct("patient_id").alias("n_patients"),
            F.count_if(F.col("admissions") > 0).alias("admission_rows"),
        )
        .where(F.col("n_patients") > F.col("admission_rows"))
        .join(descriptions(t), "description_id")
        .select("age_band", "diagnosis", "hospital", "n_patients", "admission_rows")
    )


def zero_admission_diagnoses(t: Tables) -> DataFrame:
    """(fact hospital text, diagnosis id) pairs with rows whose admissions sum to
    exactly 0; all-NULL groups are excluded. Sorted by hospital.

    The facts are summed per pair first and the description is joined to the
    aggregate, which keeps the same pairs as joining first.
    """
    per_pair = (
        t.clinic_stats.groupBy("hospital", "diagnosis_id")
        .agg(total("admissions"))
        .where(F.col("total_admissions") == 0)
    )
    return (
        join_diagnoses(per_pair, t)
        .select("hospital", "diagnosis_id", "diagnosis")
        .orderBy(asc("hospital"))
    )


def unserved_diagnoses(t: Tables) -> DataFrame:
    """Listed hospital and diagnosis description pairs that no fact row with
    non-NULL admissions serves. A NULL description is one value of the grid.

    Sorted by hospital, then diagnosis.
    """
    served_ids = (
        facts(t, "hospital", "diagnosis_id", "admissions")
        .where(F.col("admissions").isNotNull())
        .select("hospital", "diagnosis_id")
        .distinct()
    )
    served = join_diagnoses(served_ids, t)
    gaps = missing_pairs(
        t.hospitals,
        t.diagnoses,
        served,
        "hospital",
        "diagnosis",
        null_safe_right=True,
        broadcast_right=t.is_small("diagnoses"),
    )
    return gaps.select(
        "hospital", "diagnosis", F.lit(None).cast("bigint").alias("admissions")
    ).orderBy(asc("hospital"), asc("diagnosis"))


def missing_hospital_periods(t: Tables) -> DataFrame:
    """Listed hospital and listed period pairs with no fact row reporting admissions."""
    covered = facts(t, "hospital", "period", "admissions").where(F.col("admissions").isNotNull())
    return missing_pairs(
        t.hospitals,
        t.periods,
        covered,
        "hospital",
        "period",
        broadcast_right=t.is_small("periods"),
    )


def multi_hospital_patients(t: Tables) -> DataFrame:
    """Listed patients whose facts come from two or more listed hospitals.

    Facts are reduced to distinct (patient, hospital text) pairs before the
    hospital list and the patient table are joined.
    """
    pairs = t.clinic_stats.select("patient_id", "hospital").distinct()
    per_patient = (
        join_hospitals(pairs, t)
        .groupBy("patient_id")
        .agg(F.count_distinct("hospital").alias("n_hospitals"))
        .where(F.col("n_hospitals") >= 2)
    )
    return join_patients(per_patient, t).select("patient_id", "age_band", "n_hospitals")
