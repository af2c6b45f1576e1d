"""Reports stay right when a few keys hold most rows and joins are shuffled.

The data set is made up for the test: one hospital, one patient and one
diagnosis each hold a large share of the fact rows, with NULL keys and
measures, exact repeats and keys that no dimension lists.
"""

from __future__ import annotations

import datetime as dt
import inspect
import os
import random

import pytest

from caresight import jobs
from caresight.model import SCHEMAS, WARD_REPORTS
from oracle import assert_same_rows, duckdb_rows, has_reference_sql, reference_sql, spark_rows

REGIONS = [("Norte",), ("Sul",), ("Centro",)]
HOSPITALS = [("Hospital de São Roque", "Norte"), ("Centro Hospitalar do Sul", "Sul"), ("Clínica Ábaco", None)]
HOSPITALS += [(f"Hospital {i:02d}", ["Norte", "Sul", "Centro", "Ilhas"][i % 4]) for i in range(12)]
DIAGNOSES = [(i, f"C{i % 7}", f"Pneumonia tipo {i % 9}" if i % 5 else None) for i in range(1, 40)]
PATIENTS = [(i, ["0-4", "5-14", "15-24", "25-44", None][i % 5], ["F", "M", "f", None][i % 4]) for i in range(1, 300)]
PERIODS = [(f"2023-{m:02d}",) for m in range(1, 13)]


def _facts(seed: int = 5) -> list[tuple]:
    rng = random.Random(seed)
    hospitals = [h for h, _ in HOSPITALS] + ["HOSPITAL 01", "Hospital 01 ", None]
    rows = []
    for _ in range(4000):
        hospital = "Hospital de São Roque" if rng.random() < 0.4 else rng.choice(hospitals)
        patient = 1 if rng.random() < 0.35 else rng.choice([*range(1, 320), None])
        diagnosis = 1 if rng.random() < 0.3 else rng.choice([*range(1, 45), None])
        period = rng.choice([p for p, in PERIODS] + ["2024-01", None])
        admissions = None if rng.random() < 0.05 else rng.choice([0, 0, 1, 2, 5, 40])
        stay = None if rng.random() < 0.05 else rng.randint(0, 60)
        outpatient = None if rng.random() < 0.05 else rng.randint(0, 9)
        deaths = None if rng.random() < 0.05 else rng.randint(0, 2)
        rows.append((period, patient, diagnosis, hospital, admissions, stay, outpatient, deaths))
    rows += rows[:200]
    return rows


def _ward_reports(seed: int = 6) -> list[tuple]:
    rng = random.Random(seed)
    rows = []
    for i in range(3000):
        hospital = "Hospital de São Roque" if rng.random() < 0.4 else rng.choice([h for h, _ in HOSPITALS])
        day = dt.datetime(2024, 1, 1) + dt.timedelta(days=rng.randrange(90))
        received = day + dt.timedelta(hours=24 + rng.expovariate(1 / 40))
        rows.append((i, rng.randrange(40), hospital, f"{day:%Y-%m-%d}", rng.randrange(9), received))
    return rows


@pytest.fixture(scope="module")
def skewed_folder(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("skewed"))
    data = {
        "regions": REGIONS,
        "hospitals": HOSPITALS,
        "diagnoses": DIAGNOSES,
        "periods": PERIODS,
        "patients": PATIENTS,
        "clinic_stats": _facts(),
    }
    for name, rows in data.items():
        spark.createDataFrame(rows, SCHEMAS[name]).repartition(4).write.parquet(
            os.path.join(folder, f"{name}.parquet")
        )
    spark.createDataFrame(_ward_reports(), WARD_REPORTS).write.parquet(os.path.join(folder, "ward_reports.parquet"))
    return folder


JOBS = sorted(
    name
    for name, fn in inspect.getmembers(jobs, inspect.isfunction)
    if fn.__module__ == "caresight.jobs" and name != "tables" and has_reference_sql(name)
)


@pytest.mark.parametrize("name", JOBS)
def test_skewed_data_matches_reference_sql(spark, skewed_folder, name):
    actual = spark_rows(getattr(jobs, name)(spark, skewed_folder))
    assert_same_rows(actual, duckdb_rows(skewed_folder, reference_sql(name)), name)


SHUFFLED = [
    "hospital_diagnosis_summary",
    "region_mortality",
    "peak_admissions_by_age",
    "top_patient_per_diagnosis",
    "stay_stats_by_age",
    "outpatient_dominant_cohorts",
    "patient_activity_summary",
    "quarantine_clinic_stats",
    "validate_clinic_stats",
    "unserved_diagnoses",
    "multi_hospital_patients",
    "mortality_by_age_gender",
]


def test_hot_diagnosis_is_a_heavy_hitter(spark, skewed_folder):
    got = {r.diagnosis_id: r.approx_rows for r in jobs.heavy_hitter_diagnoses(spark, skewed_folder).collect()}
    exact = dict(
        duckdb_rows(skewed_folder, "SELECT diagnosis_id, count(*) FROM clinic_stats WHERE diagnosis_id = 1 GROUP BY 1")
    )
    assert got[1] == exact[1]
    assert exact[1] > 0.3 * 4200 * 0.9
