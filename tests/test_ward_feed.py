"""Alerts and releases from a stream of ward reports equal those of the whole table."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from caresight import streaming
from caresight.model import HOSPITALS, WARD_REPORTS
from caresight.sources import read_table
from caresight.streaming import ward_feed
from oracle import assert_same_rows, duckdb_rows, reference_sql, spark_rows

JOBS = {
    "stream_silent_hospital_alerts": streaming.run_silent_hospital_alerts,
    "stream_daily_admission_releases": streaming.run_daily_admission_releases,
}
START = dt.datetime(2024, 1, 1)


def hours(n: float) -> dt.datetime:
    return START + dt.timedelta(hours=n)


def _land(spark, landing, rows):
    spark.createDataFrame(rows, WARD_REPORTS).coalesce(1).write.mode("append").parquet(landing)


@pytest.mark.parametrize("name", JOBS)
@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_equals_the_whole_table(spark, scratch, name, folder):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    reports = read_table(spark, os.path.join(folder, "ward_reports.parquet"), "ward_reports")
    hospitals = read_table(spark, os.path.join(folder, "hospitals.parquet"), "hospitals")
    # Shuffled rows: the results don't depend on their order. Two runs: the second resumes.
    early, late = reports.randomSplit([0.5, 0.5], seed=3)
    landing, store = os.path.join(scratch, "landing"), os.path.join(scratch, "store")
    early.repartition(2).write.parquet(landing)
    JOBS[name](hospitals, landing, store, files_per_trigger=1)
    late.repartition(1).write.mode("append").parquet(landing)
    found = spark_rows(JOBS[name](hospitals, landing, store))
    assert_same_rows(found, duckdb_rows(folder, reference_sql(name)), name)


def test_one_alert_per_silence_raised_while_it_lasts(spark, scratch):
    # Made-up reports: Hospital A stops after hour 10, B keeps reporting.
    hospitals = spark.createDataFrame([("A", "Norte"), ("B", "Norte")], HOSPITALS)
    landing, store = os.path.join(scratch, "landing"), os.path.join(scratch, "store")
    report = lambda hospital, at: (1, 1, hospital, None, None, at)
    run = lambda: spark_rows(streaming.run_silent_hospital_alerts(hospitals, landing, store))
    _land(spark, landing, [report("A", hours(0)), report("A", hours(10)), report("B", hours(60)), report("C", hours(500))])
    assert run() == []
    _land(spark, landing, [report("B", hours(82)), report("B", None)])
    assert run() == [("A", hours(10), hours(82), None)]
    assert [r.batch_id for r in ward_feed.raised_alerts(spark, store).collect()] == [1]
    _land(spark, landing, [report("A", hours(83)), report("B", hours(100))])
    assert run() == run() == [("A", hours(10), hours(82), hours(83))]
    assert ward_feed.raised_alerts(spark, store).count() == 1


def test_later_reports_leave_a_release_alone(spark, scratch):
    hospitals = spark.createDataFrame([("A", "Norte")], HOSPITALS)
    landing, store = os.path.join(scratch, "landing"), os.path.join(scratch, "store")
    run = lambda: spark_rows(streaming.run_daily_admission_releases(hospitals, landing, store))
    _land(spark, landing, [(1, 7, "A", "2024-01-01", 5, hours(30)), (2, 8, "A", "2024-01-01", None, hours(40))])
    assert run() == []
    # The day closes 96 hours after its start; a report received then is late.
    _land(spark, landing, [(3, 7, "A", "2024-01-01", 9, hours(96))])
    assert run() == [("A", "2024-01-01", 5, 9, 1)]
    _land(spark, landing, [(4, 8, "A", "2024-01-01", 2, hours(99)), (5, 8, "A", "2024-01-32", 2, hours(99))])
    assert run() == [("A", "2024-01-01", 5, 11, 2)]
    published = ward_feed.releases(spark, store).collect()
    assert [(r.released_admissions, r.batch_id) for r in published] == [(5, 1)]


def test_days_are_counted_without_state_in_python(spark, scratch, capsys):
    hospitals = spark.createDataFrame([("A", "Norte")], HOSPITALS)
    landing = os.path.join(scratch, "landing")
    # Made-up reports: of the ward's two reports only the later one counts, in whichever batch it comes.
    _land(spark, landing, [(2, 7, "A", "2024-01-01", 5, hours(40))])
    _land(spark, landing, [(1, 7, "A", "2024-01-01", 9, hours(30)), (3, 8, "A", "2024-01-02", 1, hours(200))])
    plan = ward_feed.release_plan(hospitals, landing, os.path.join(scratch, "store"), 1)
    plan.stream.explain()
    assert "InPandas" not in capsys.readouterr().out
    found = streaming.run_daily_admission_releases(hospitals, landing, os.path.join(scratch, "store"), 1)
    assert_same_rows(spark_rows(found), [("A", "2024-01-01", 5, 5, 0), ("A", "2024-01-02", 0, 1, 1)])
