"""Outbreak signals, and estimates held against what came true."""

from __future__ import annotations

import dataclasses
import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from caresight.model import HOSPITALS, WARD_REPORTS
from caresight.plans import forecasts, outbreaks, wards
from caresight.plans.common import month_number
from caresight.sources import load_tables, read_table
from conftest import make_tables
from oracle import assert_same_rows, duckdb_rows, reference_sql, spark_rows


def test_a_planted_outbreak_is_found(spark):
    # Made-up facts: two admissions a month everywhere, and forty in Sul in March and April.
    facts = [
        (f"2023-{m:02d}", 1, 1, hospital, 40 if hospital == "Hospital E" and m in (3, 4) else 2, 0, 0, 0)
        for m in range(1, 13)
        for hospital in ("Hospital A", "Hospital D", "Hospital E")
    ]
    # One region only: nothing to compare with. Unusable months and unlisted hospitals don't count.
    facts += [("2023-05", 1, 4, "Hospital A", 9, 0, 0, 0), ("2023-13", 1, 1, "Hospital A", 900, 0, 0, 0)]
    facts += [(None, 1, 1, "Hospital A", 900, 0, 0, 0), ("2023-01", 1, 2, "Unknown", 9, 0, 0, 0), ("2023-02", 1, 2, "Hospital A", None, 0, 0, 0)]
    found = outbreaks.diagnosis_outbreak_signals(make_tables(spark, facts=facts)).collect()
    assert [(r.diagnosis, r.region, r.first_period, r.last_period, r.admissions) for r in found] == [
        ("Gripe", "Sul", "2023-03", "2023-04", 80)
    ]
    assert found[0].expected_admissions == pytest.approx(100 * 88 / 148)
    assert outbreaks.diagnosis_outbreak_signals(make_tables(spark, facts=[])).count() == 0


def test_outbreaks_on_odd_rows(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    found = outbreaks.diagnosis_outbreak_signals(load_tables(spark, folder))
    assert_same_rows(spark_rows(found), duckdb_rows(folder, reference_sql("diagnosis_outbreak_signals")))


def test_patient_predictions_beat_last_year_and_the_mean(spark, sf01):
    t = load_tables(spark, sf01)
    latest = t.clinic_stats.agg(F.max(month_number())).first()[0]
    known = dataclasses.replace(t, clinic_stats=t.clinic_stats.where(month_number() <= latest - 12))
    predicted = forecasts.predict_patient_admissions(known)

    def year(after: int, name: str):
        rows = t.clinic_stats.where(month_number().between(after + 1, after + 12))
        return rows.groupBy("patient_id").agg(F.sum("admissions").alias(name))

    both = predicted.join(year(latest - 12, "actual"), "patient_id", "left").join(year(latest - 24, "last"), "patient_id", "left")
    both = both.na.fill(0).cache()
    mean = both.agg(F.avg("last")).first()[0]
    error = lambda guess: F.sum((guess - F.col("actual")) ** 2)
    ours, repeated, average = both.agg(error(F.col("expected_admissions")), error(F.col("last")), error(F.lit(mean))).first()
    assert ours < repeated and ours < average
    assert both.count() == t.patients.count()
    assert both.where("expected_admissions is null or expected_admissions < 0").count() == 0


def test_patient_predictions_with_little_history(spark):
    found = forecasts.predict_patient_admissions(make_tables(spark)).collect()
    assert {r.patient_id: r.expected_admissions for r in found} == {1: 15, 2: 10, 3: 2, 4: 8}
    assert [r.expected_admissions for r in forecasts.predict_patient_admissions(make_tables(spark, facts=[])).collect()] == [0] * 4


def test_nowcasts_are_nearer_than_what_was_received(spark, sf01):
    reports = read_table(spark, os.path.join(sf01, "ward_reports.parquet"), "ward_reports")
    hospitals = read_table(spark, os.path.join(sf01, "hospitals.parquet"), "hospitals")
    latest = reports.join(hospitals.where("region is not null"), "hospital").where("ward_id is not null and received_at is not null")
    final = latest.groupBy("region", "hospital", "day", "ward_id").agg(
        F.max(F.struct("received_at", "report_id", "admissions"))["admissions"].alias("n")
    ).groupBy("region", "day").agg(F.sum("n").alias("final"))
    final = final.cache()
    errors = [0.0, 0.0]
    for end in ("2024-07-01", "2024-09-01", "2024-11-01"):
        known = reports.where(F.col("received_at") < F.lit(end).cast("timestamp_ntz"))
        both = wards.nowcast_region_admissions(known, hospitals).join(final, ["region", "day"], "left").na.fill(0)
        found = both.agg(*(F.sum(F.abs(F.col(c) - F.col("final"))) for c in ("nowcast", "received_admissions"))).first()
        errors = [a + b for a, b in zip(errors, found)]
    assert errors[0] < errors[1]


def test_nowcast_of_a_steady_ward(spark):
    # Made-up reports: ten admissions a day, reported by one ward at noon of the next day and
    # by another three days later.
    start, reports = dt.datetime(2024, 1, 1), []
    for day in range(70):
        for ward, delay in ((1, 36), (2, 84)):
            at = start + dt.timedelta(days=day, hours=delay)
            if at < start + dt.timedelta(days=70):
                reports.append((len(reports), ward, "Hospital A", str((start + dt.timedelta(days=day)).date()), 10, at))
    last = max(r[5] for r in reports)
    # Replaced by a later report, without ward, without time, on no date, from an unlisted hospital.
    reports += [(900, 1, "Hospital A", "2024-03-08", 99, start), (901, None, "Hospital A", "2024-03-08", 99, last)]
    reports += [(902, 1, "Hospital A", "2024-03-08", 99, None), (903, 1, "Hospital A", "2024-02-30", 99, last), (904, 1, "X", "2024-03-08", 99, last)]
    hospitals = spark.createDataFrame([("Hospital A", "Norte"), ("X", None)], HOSPITALS)
    found = wards.nowcast_region_admissions(spark.createDataFrame(reports, WARD_REPORTS), hospitals).orderBy("day").collect()
    assert len(found) == 14 and found[-1].day == "2024-03-09"
    assert [r.received_admissions for r in found[-4:]] == [20, 20, 10, 10]
    assert [round(r.nowcast, 6) for r in found] == [20] * 14
    assert wards.nowcast_region_admissions(spark.createDataFrame([], WARD_REPORTS), hospitals).count() == 0
