"""Every job with reference SQL returns the same rows as DuckDB on the same files."""

from __future__ import annotations

import inspect
import os

import pytest

from caresight import jobs
from oracle import assert_same_rows, duckdb_rows, has_reference_sql, reference_sql, spark_rows

JOBS = sorted(
    name
    for name, fn in inspect.getmembers(jobs, inspect.isfunction)
    if fn.__module__ == "caresight.jobs" and name != "tables" and has_reference_sql(name)
)


def test_every_report_has_a_job():
    assert len(JOBS) >= 60


@pytest.mark.parametrize("name", JOBS)
def test_matches_reference_sql(spark, name):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    actual = spark_rows(getattr(jobs, name)(spark, folder))
    expected = duckdb_rows(folder, reference_sql(name))
    assert_same_rows(actual, expected, name)
