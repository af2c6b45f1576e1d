"""Approximate reports stay within their stated error of the exact answers."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from caresight.plans import approximate
from caresight.sources import load_tables
from oracle import duckdb_rows


@pytest.fixture(scope="module")
def folder():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="module")
def tables(spark, folder):
    return load_tables(spark, folder)


def test_distinct_patients_by_hospital_within_five_percent(tables, folder):
    exact = dict(
        duckdb_rows(
            folder,
            "SELECT h.hospital, count(DISTINCT c.patient_id) FROM clinic_stats c "
            "JOIN hospitals h ON c.hospital = h.hospital GROUP BY h.hospital",
        )
    )
    got = {r.hospital: r.approx_patients for r in approximate.approx_distinct_patients_by_hospital(tables).collect()}
    assert set(got) == set(exact)
    for hospital, n in exact.items():
        assert abs(got[hospital] - n) <= 0.05 * n


def test_distinct_patients_by_region_period_within_five_percent(tables, folder):
    exact = {
        (r, p): n
        for r, p, n in duckdb_rows(
            folder,
            "SELECT r.region, c.period, count(DISTINCT c.patient_id) FROM clinic_stats c "
            "JOIN hospitals h ON c.hospital = h.hospital JOIN regions r ON h.region = r.region "
            "GROUP BY r.region, c.period",
        )
    }
    got = {
        (r.region, r.period): r.approx_patients
        for r in approximate.approx_distinct_patients_by_region_period(tables).collect()
    }
    assert set(got) == set(exact)
    assert all(abs(got[k] - n) <= 0.05 * n for k, n in exact.items())


def _rank_ok(values, reported, q):
    m = len(values)
    smaller = sum(v < reported for v in values)
    at_most = sum(v <= reported for v in values)
    return smaller <= (q + 0.01) * m and at_most >= (q - 0.01) * m


def test_median_stay_by_age_within_one_percent_in_rank(tables, folder):
    values: dict = {}
    for band, x in duckdb_rows(
        folder,
        "SELECT p.age_band, c.stay_days FROM clinic_stats c JOIN patients p ON c.patient_id = p.patient_id "
        "WHERE p.age_band IS NOT NULL AND c.stay_days IS NOT NULL",
    ):
        values.setdefault(band, []).append(x)
    got = {r.age_band: r.approx_median for r in approximate.approx_median_stay_by_age(tables).collect()}
    for band, xs in values.items():
        assert _rank_ok(xs, got[band], 0.5)


def test_stay_quantiles_by_diagnosis_within_one_percent_in_rank(tables, folder):
    values: dict = {}
    for d, x in duckdb_rows(
        folder,
        "SELECT d.diagnosis, c.stay_days FROM clinic_stats c JOIN diagnoses d ON c.diagnosis_id = d.diagnosis_id "
        "WHERE c.stay_days IS NOT NULL",
    ):
        values.setdefault(d, []).append(x)
    rows = approximate.approx_stay_quantiles_by_diagnosis(tables).collect()
    for r in rows:
        xs = values.get(r.diagnosis)
        if not xs:
            assert r.p50 is None and r.p90 is None and r.p99 is None
            continue
        assert r.p50 <= r.p90 <= r.p99
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert _rank_ok(xs, v, q)


def test_heavy_hitters_contain_every_frequent_id(tables, folder):
    counts = duckdb_rows(folder, "SELECT diagnosis_id, count(*) FROM clinic_stats WHERE diagnosis_id IS NOT NULL GROUP BY 1")
    n = duckdb_rows(folder, "SELECT count(*) FROM clinic_stats")[0][0]
    got = {r.diagnosis_id: r.approx_rows for r in approximate.heavy_hitter_diagnoses(tables).collect()}
    for d, c in counts:
        if c >= 0.01 * n:
            assert abs(got[d] - c) <= 0.001 * n
        if c < 0.005 * n:
            assert d not in got


def test_small_groups_are_estimated_within_the_promise(spark):
    # Made-up facts: 2,000 hospitals with 2 to 20 patients each.
    ids = (
        spark.range(2000)
        .selectExpr("concat('H', id) AS hospital", "id", "explode(sequence(0L, id % 19 + 1)) AS i")
        .selectExpr("hospital", "i * 1000003 + id * 7 AS patient_id")
    )
    found = ids.groupBy("hospital").agg(approximate._distinct_patients(), F.count_distinct("patient_id").alias("n"))
    assert found.where("abs(approx_patients - n) > 0.05 * n").count() == 0
