"""Reports with a defined order return their rows in exactly that order."""

from __future__ import annotations

import os

import pytest

from caresight import jobs
from oracle import duckdb_rows, reference_sql

# Reports whose sort keys are unique, so the whole row order is fixed, with the
# number of leading columns that form the sort key.
TOTALLY_ORDERED = {
    "list_hospitals": 1,
    "hospital_diagnosis_summary": 2,
    "hospital_diagnosis_variety": 2,
    "deaths_by_period": 3,
    "period_totals": 1,
    "region_period_mortality": 2,
    "yearly_deaths_by_hospital": 2,
    "unserved_diagnoses": 2,
    "hospital_month_over_month": 2,
    "period_coverage": 1,
}


def test_zero_admission_diagnoses_sorted_by_hospital_nulls_first(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    hospitals = [r.hospital for r in jobs.zero_admission_diagnoses(spark, folder).collect()]
    key = [(h is not None, h or "") for h in hospitals]
    assert key == sorted(key)


def test_region_totals_order(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    got = [tuple(r) for r in jobs.region_totals(spark, folder).collect()]
    expected = duckdb_rows(folder, reference_sql("region_totals"))
    assert got == expected


def test_outpatient_ratio_order_keys(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    got = [(r.age_band, r.outpatient_rows, r.total_admissions) for r in jobs.outpatient_admission_ratio(spark, folder).collect()]
    expected = [(r[1], r[2], r[3]) for r in duckdb_rows(folder, reference_sql("outpatient_admission_ratio"))]
    assert got == expected
