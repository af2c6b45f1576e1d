"""Streaming jobs: results equal the batch reports, also across a stop and restart."""

from __future__ import annotations

import os

from caresight import streaming
from caresight.model import CLINIC_STATS, FACT_COLUMNS
from caresight.plans import quality, rankings, summaries
from conftest import EDGE_FACTS, make_tables
from oracle import assert_same_rows, spark_rows

# Made-up arrivals: a late January row arrives after February rows, and a row
# is sent twice.
LATE = [
    ("2023-01", 2, 2, "Hospital D", 3, 6, 0, 5),
    ("2023-02", 1, 1, "Hospital A", 10, 20, 1, 1),
    ("2023-02", 1, 1, "Hospital A", 10, 20, 1, 1),
    (None, 3, 3, "Hospital Évora", 1, 1, 1, 1),
]


def _land(spark, landing, rows):
    spark.createDataFrame(rows, CLINIC_STATS).coalesce(1).write.mode("append").parquet(landing)


def _arrive_in_two_runs(spark, scratch, run):
    landing = os.path.join(scratch, "landing")
    store = os.path.join(scratch, "store")
    t = make_tables(spark)
    _land(spark, landing, EDGE_FACTS[:5])
    _land(spark, landing, EDGE_FACTS[5:])
    # One file per micro-batch in the first run, all new files at once after it.
    first = run(t, landing, store, files_per_trigger=1)
    _land(spark, landing, LATE)
    second = run(t, landing, store)
    return first, second, make_tables(spark, facts=EDGE_FACTS), make_tables(spark, facts=EDGE_FACTS + LATE)


def test_region_totals_resume_and_count_each_row_once(spark, scratch):
    first, second, before, after = _arrive_in_two_runs(spark, scratch, streaming.run_region_totals)
    # first is a lazy view of the stored table; compare the final state.
    assert_same_rows(spark_rows(second), spark_rows(summaries.region_totals(after)))
    assert spark_rows(summaries.region_totals(before)) != spark_rows(summaries.region_totals(after))


def test_deaths_by_period_late_rows_update_earlier_months(spark, scratch):
    _, second, _, after = _arrive_in_two_runs(spark, scratch, streaming.run_deaths_by_period)
    assert_same_rows(spark_rows(second), spark_rows(summaries.deaths_by_period(after)))


def test_hospital_diagnosis_summary(spark, scratch):
    _, second, _, after = _arrive_in_two_runs(spark, scratch, streaming.run_hospital_diagnosis_summary)
    assert_same_rows(spark_rows(second), spark_rows(summaries.hospital_diagnosis_summary(after)))


def test_only_large_states_are_kept_on_disk(spark, scratch):
    landing = os.path.join(scratch, "landing")
    _land(spark, landing, EDGE_FACTS)
    kinds = {}
    for name, run in (("large", streaming.run_deaths_by_period), ("small", streaming.run_region_totals)):
        run(make_tables(spark), landing, os.path.join(scratch, name))
        with open(os.path.join(scratch, name, "checkpoint", "offsets", "0")) as offsets:
            kinds[name] = "RocksDB" in offsets.read()
    assert kinds == {"large": True, "small": False}
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None


def test_monthly_region_admissions(spark, scratch):
    _, second, _, after = _arrive_in_two_runs(spark, scratch, streaming.run_monthly_region_admissions)
    assert_same_rows(spark_rows(second), spark_rows(summaries.monthly_region_admissions(after)))


def test_peak_death_period_revised_by_late_rows(spark, scratch):
    _, second, _, after = _arrive_in_two_runs(spark, scratch, streaming.run_peak_death_period)
    expected = spark_rows(rankings.peak_death_period(after))
    assert ("Hospital D", "2023-01", 5) in expected
    assert_same_rows(spark_rows(second), expected)


def test_quarantine_writes_each_row_exactly_once(spark, scratch):
    def run(t, landing, store, files_per_trigger=None):
        return streaming.run_quarantine(t, landing, store, files_per_trigger)

    _, (clean, quarantined), _, after = _arrive_in_two_runs(spark, scratch, run)
    everything = clean.unionByName(quarantined.select(*FACT_COLUMNS))
    assert_same_rows(spark_rows(everything), EDGE_FACTS + LATE)
    assert_same_rows(spark_rows(quarantined), spark_rows(quality.quarantined_rows(after)))


def test_compacted_change_log_reads_the_same(spark, scratch):
    from caresight.streaming import changelog

    landing = os.path.join(scratch, "landing")
    store = os.path.join(scratch, "store")
    t = make_tables(spark)
    for chunk in (EDGE_FACTS[:3], EDGE_FACTS[3:6], EDGE_FACTS[6:]):
        _land(spark, landing, chunk)
    before = spark_rows(streaming.run_deaths_by_period(t, landing, store, files_per_trigger=1))
    result = os.path.join(store, "result")
    schema = summaries.deaths_by_period(t).schema
    keys = ["period", "hospital", "diagnosis"]
    assert changelog.compact(spark, result, schema, keys) == 2
    assert_same_rows(spark_rows(changelog.current_rows(spark, result, schema, keys)), before)
    _land(spark, landing, LATE)
    after = streaming.run_deaths_by_period(t, landing, store)
    expected = spark_rows(summaries.deaths_by_period(make_tables(spark, facts=EDGE_FACTS + LATE)))
    assert_same_rows(spark_rows(after), expected)
    assert changelog.latest_snapshot(spark, result) == 2


def test_continuous_run_can_stop_and_resume(spark, scratch):
    from caresight.streaming.reports import current, start

    landing = os.path.join(scratch, "landing")
    store = os.path.join(scratch, "store")
    t = make_tables(spark)
    _land(spark, landing, EDGE_FACTS)
    query = start("region_totals", t, landing, store, processing_time="1 second", files_per_trigger=1)
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    _land(spark, landing, LATE)
    query = start("region_totals", t, landing, store, processing_time="1 second", files_per_trigger=1)
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    expected = spark_rows(summaries.region_totals(make_tables(spark, facts=EDGE_FACTS + LATE)))
    assert_same_rows(spark_rows(current("region_totals", t, landing, store)), expected)


def test_streams_snapshot_their_result_periodically(spark, scratch, monkeypatch):
    from caresight.streaming import changelog, reports

    monkeypatch.setattr(reports, "COMPACT_EVERY", 2)
    landing = os.path.join(scratch, "landing")
    store = os.path.join(scratch, "store")
    t = make_tables(spark)
    for row in EDGE_FACTS[:5]:
        _land(spark, landing, [row])
    got = streaming.run_hospital_diagnosis_summary(t, landing, store, files_per_trigger=1)
    assert changelog.latest_snapshot(spark, os.path.join(store, "result")) == 4
    expected = spark_rows(summaries.hospital_diagnosis_summary(make_tables(spark, facts=EDGE_FACTS[:5])))
    assert_same_rows(spark_rows(got), expected)


def test_change_log_keeps_latest_row_per_key_with_null_keys(spark, scratch):
    from caresight.streaming import changelog

    table = os.path.join(scratch, "log")
    schema = "k string, v bigint"
    changelog.write_batch(spark.createDataFrame([("a", 1), (None, 2)], schema), table, 0)
    changelog.write_batch(spark.createDataFrame([(None, 5)], schema), table, 1)
    changelog.write_batch(spark.createDataFrame([("a", 7)], schema), table, 2)
    struct = spark.createDataFrame([], schema).schema
    got = {tuple(r) for r in changelog.current_rows(spark, table, struct, ["k"]).collect()}
    assert got == {("a", 7), (None, 5)}
    assert {tuple(r) for r in changelog.current_rows(spark, table, struct, ["k"], up_to_batch=1).collect()} == {
        ("a", 1),
        (None, 5),
    }
