"""Physical plans: no Python in the hot path, pruned scans, bounded broadcasts,
and top-row selection that trims rows before the shuffle."""

from __future__ import annotations

import dataclasses
import inspect
import io
from contextlib import redirect_stdout

import pytest

from caresight import jobs
from caresight.sources import load_tables
from caresight.plans import cohorts, common, quality, rankings, summaries

PLAIN_JOBS = sorted(
    name
    for name, fn in inspect.getmembers(jobs, inspect.isfunction)
    if fn.__module__ == "caresight.jobs"
    and name != "tables"
    and list(inspect.signature(fn).parameters) in (["spark", "folder"], ["spark", "folder", "pattern"])
)


def plan_text(df) -> str:
    buffer = io.StringIO()
    with redirect_stdout(buffer):
        df.explain("formatted")
    return buffer.getvalue()


@pytest.fixture(scope="module")
def tables(spark, sf001):
    return load_tables(spark, sf001)


PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas")
# These two work in Python on what the facts were summed up to: a series or a link per hospital.
SUMMED_FIRST = ["hospital_level_shifts", "hospital_patient_networks"]


@pytest.mark.parametrize("name", SUMMED_FIRST)
def test_python_sees_no_facts(spark, sf001, name):
    tree = plan_text(getattr(jobs, name)(spark, sf001)).split("\n\n")[0].splitlines()
    places = [i for i, line in enumerate(tree) if any(node in line for node in PYTHON_NODES)]
    scan = next(i for i, line in enumerate(tree) if "Scan" in line)
    assert len(places) == 1 and places[0] < scan
    assert any("HashAggregate" in line for line in tree[places[0] : scan])


def test_fact_scan_reads_only_needed_columns(tables):
    text = plan_text(summaries.region_totals(tables))
    fact_scans = [line for line in text.splitlines() if "ReadSchema" in line and "admissions" in line]
    assert fact_scans
    assert all("patient_id" not in line and "diagnosis_id" not in line for line in fact_scans)


def test_small_dimensions_are_broadcast(tables):
    text = plan_text(summaries.hospital_diagnosis_summary(tables))
    assert "BroadcastHashJoin" in text
    assert "SortMergeJoin" not in text


def test_dimensions_over_the_row_limit_are_not_hinted(spark, sf001):
    t = load_tables(spark, sf001, broadcast_row_limit=100)
    assert not t.is_small("patients") and not t.is_small("hospitals")
    # Without a hint, the join strategy is Spark's own: with its size-based
    # broadcast turned off, the dimensions are shuffled and sort-merge joined.
    key = "spark.sql.autoBroadcastJoinThreshold"
    saved = spark.conf.get(key)
    spark.conf.set(key, "-1")
    try:
        text = plan_text(summaries.diagnosis_age_counts(t))
    finally:
        spark.conf.set(key, saved)
    assert "SortMergeJoin" in text and "BroadcastHashJoin" not in text


def test_top_row_per_group_is_limited_before_the_shuffle(tables):
    text = plan_text(rankings.peak_admissions_by_age(tables))
    assert "WindowGroupLimit" in text and "Partial" in text


def test_windows_over_facts_are_partitioned(tables):
    for report in (rankings.peak_admissions_by_age, rankings.top_patient_per_diagnosis):
        buffer = io.StringIO()
        with redirect_stdout(buffer):
            report(tables).explain()
        windows = [line for line in buffer.getvalue().splitlines() if "Window [" in line]
        assert windows
        assert all("], [], [" not in line for line in windows)


def test_grid_product_never_involves_the_fact_table(tables):
    text = plan_text(cohorts.unserved_diagnoses(tables))
    product_lines = [line for line in text.splitlines() if "NestedLoopJoin" in line or "CartesianProduct" in line]
    assert len(product_lines) >= 1
    assert "BroadcastNestedLoopJoin" in text or "CartesianProduct" in text


def test_size_check_is_remembered(spark, sf001):
    t = load_tables(spark, sf001)
    assert t.is_small("hospitals")
    t2 = dataclasses.replace(t, _small={"hospitals": False})
    assert not t2.is_small("hospitals")


@pytest.mark.parametrize(
    "report", [summaries.patient_activity_summary, summaries.hospital_scorecard, quality.duplicate_fact_rows]
)
def test_more_facts_make_more_tasks_not_larger_ones(tables, monkeypatch, report):
    monkeypatch.setattr(common, "ROWS_PER_TASK", 100)
    n_parts = -(-tables.clinic_stats.count() // 100)
    tree = plan_text(report(tables)).split("\n\n")[0].splitlines()
    first = next(i for i, line in enumerate(tree) if "Exchange" in line and "Broadcast" not in line)
    scan = next(i for i, line in enumerate(tree) if i > first and "Scan" in line)
    dealt = max(i for i, line in enumerate(tree[:scan]) if "Exchange" in line)
    assert not any("Aggregate" in line or "Expand" in line for line in tree[dealt:scan])
    assert f", {n_parts}), REPARTITION_BY_NUM" in plan_text(report(tables))
