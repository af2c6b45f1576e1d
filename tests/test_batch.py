"""The batch report run writes every report once and resumes after a stop."""

from __future__ import annotations

import dataclasses
import os
from collections import Counter

import pytest

from caresight import batch
from caresight.model import SCHEMAS
from caresight.plans import summaries
from caresight.plans.common import cohort_totals
from caresight.sources import load_tables


def test_report_batch_writes_all_reports_and_resumes(spark, sf001, scratch):
    out = os.path.join(scratch, "reports")
    t = load_tables(spark, sf001)
    # A stopped run: two reports finished and were recorded, one folder is partial.
    for name in ("region_totals", "table_counts"):
        made_from = batch._made_from(name, sf001, "parquet", ("%", "%"), batch._files_seen(spark, sf001, "parquet"))
        batch._run_one(spark, t, out, name, ("%", "%"), made_from)
    spark.createDataFrame([(1,)], "x int").write.parquet(os.path.join(out, "list_regions"))
    manifest = batch.run_report_batch(spark, sf001, out, "parquet", "hospital de s_o%", "centro hospitalar%")
    got = {r.report: r.n_rows for r in manifest.collect()}
    assert set(got) == set(batch.REPORTS)
    for name, n in got.items():
        assert spark.read.parquet(os.path.join(out, name)).count() == n
    assert got["list_regions"] == 9
    again = batch.run_report_batch(spark, sf001, out, "parquet", "hospital de s_o%", "centro hospitalar%")
    assert {r.report: r.n_rows for r in again.collect()} == got


def test_reports_by_age_start_from_shared_totals(spark, edge):
    shared = dataclasses.replace(edge, cohorts=cohort_totals(edge), clinic_stats=edge.clinic_stats.limit(0))
    for name in batch.COHORT_REPORTS:
        expected = batch.REPORTS[name](edge, "%", "%").collect()
        assert expected
        assert Counter(batch.REPORTS[name](shared, "%", "%").collect()) == Counter(expected)


def test_command_line_entry_point(spark, sf001, scratch):
    out = os.path.join(scratch, "cli")
    code = batch.main(
        ["--input", sf001, "--output", out, "--profile-pattern", "hospital%", "--region-pattern", "%"]
    )
    assert code == 0
    assert os.path.isdir(os.path.join(out, "hospital_profile"))


def test_report_batch_reads_csv_tables_like_parquet(spark, sf001, scratch):
    from caresight.sources import write_report

    t = load_tables(spark, sf001)
    csv_folder = os.path.join(scratch, "csv")
    for name in SCHEMAS:
        write_report(t.table(name), os.path.join(csv_folder, f"{name}.csv"), "csv")
    from_csv = batch.run_report_batch(
        spark, csv_folder, os.path.join(scratch, "from_csv"), "csv", "hospital de s_o%", "centro hospitalar%"
    )
    from_parquet = batch.run_report_batch(
        spark, sf001, os.path.join(scratch, "from_parquet"), "parquet", "hospital de s_o%", "centro hospitalar%"
    )
    assert {tuple(r) for r in from_csv.collect()} == {tuple(r) for r in from_parquet.collect()}


def test_a_rerun_with_another_pattern_rebuilds_that_report(spark, sf001, scratch):
    out = os.path.join(scratch, "reports")
    batch.run_report_batch(spark, sf001, out, "parquet", "hospital de s_o%", "%")
    again = {r.report: r.n_rows for r in batch.run_report_batch(spark, sf001, out, "parquet", "%", "%").collect()}
    every = summaries.hospital_profile(load_tables(spark, sf001), "%").count()
    assert again["hospital_profile"] == every == spark.read.parquet(os.path.join(out, "hospital_profile")).count()


def test_a_stop_while_a_report_is_replaced_is_made_good(spark, edge, scratch, monkeypatch):
    folder, out = os.path.join(scratch, "tables"), os.path.join(scratch, "reports")
    for name in SCHEMAS:
        edge.table(name).write.parquet(os.path.join(folder, f"{name}.parquet"))
    few = {name: batch.REPORTS[name] for name in ("list_regions", "hospital_profile")}
    monkeypatch.setattr(batch, "REPORTS", few)
    first = batch.run_report_batch(spark, folder, out, "parquet", "%", "%").collect()

    def stop(spark, output, name, n_rows, made_from, note=batch._note):
        if n_rows is not None:
            raise InterruptedError(name)
        note(spark, output, name, n_rows, made_from)

    with monkeypatch.context() as patched:
        patched.setattr(batch, "_note", stop)
        with pytest.raises(InterruptedError):
            batch.run_report_batch(spark, folder, out, "parquet", "Hospital A", "%")
    again = batch.run_report_batch(spark, folder, out, "parquet", "%", "%").collect()
    assert sorted(again) == sorted(first)
    assert spark.read.parquet(os.path.join(out, "hospital_profile")).count() == dict(first)["hospital_profile"]
    # The same folder with other files in it is another input.
    edge.regions.limit(1).write.mode("overwrite").parquet(os.path.join(folder, "regions.parquet"))
    assert dict(batch.run_report_batch(spark, folder, out, "parquet", "%", "%").collect())["list_regions"] == 1
