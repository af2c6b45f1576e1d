"""Batch loads and merges: replays change nothing, stops lose nothing."""

from __future__ import annotations

import dataclasses
import os

import pytest
from pyspark.sql import functions as F

from caresight.model import CLINIC_STATS, FACT_COLUMNS
from caresight.operators import batches
from caresight.operators.batches import applied_batches
from caresight.plans import incremental, mortality, quality, summaries
from conftest import EDGE_FACTS, make_tables
from oracle import assert_same_rows, spark_rows

# Made-up rows: the edge facts plus a NULL-period row and an exact repeat.
FACTS = EDGE_FACTS + [
    (None, 1, 2, "Hospital B", 2, 5, 1, 1),
    ("2023-01", 1, 1, "Hospital A", 10, 20, 1, 1),
]


def _tables(spark, facts=FACTS):
    return make_tables(spark, facts=facts)


def test_append_loads_every_row_once_across_a_stop(spark, scratch):
    t = _tables(spark)
    store = os.path.join(scratch, "store")
    # A first run stops after the 2023-01 batch.
    first = dataclasses.replace(t, clinic_stats=t.clinic_stats.where(F.col("period") == "2023-01"))
    incremental.append_clinic_stats_batches(first, store, batches_per_commit=1)
    stored = incremental.append_clinic_stats_batches(t, store, batches_per_commit=1)
    assert_same_rows(spark_rows(stored), FACTS)
    again = incremental.append_clinic_stats_batches(t, store)
    assert_same_rows(spark_rows(again), FACTS)
    assert set(applied_batches(spark, store)) == {("2023-01", False), ("2023-02", False), (None, True)}


def test_a_changed_batch_replaces_its_earlier_copy(spark, scratch):
    store = os.path.join(scratch, "store")
    incremental.append_clinic_stats_batches(_tables(spark), store)
    changed = FACTS + [("2023-01", 2, 2, "Hospital B", 1, 1, 1, 0)]
    stored = incremental.append_clinic_stats_batches(_tables(spark, changed), store)
    assert_same_rows(spark_rows(stored), changed)


def test_a_named_load_resumes(spark, scratch):
    t = _tables(spark)
    store = os.path.join(scratch, "store")
    first = dataclasses.replace(t, clinic_stats=t.clinic_stats.where(F.col("period") == "2023-01"))
    incremental.append_clinic_stats_batches(first, store, load="monday")
    stored = incremental.append_clinic_stats_batches(t, store, load="monday")
    assert_same_rows(spark_rows(stored), FACTS)
    versions = applied_batches(spark, store)
    assert versions[("2023-01", False)] < versions[("2023-02", False)]


def test_null_and_empty_periods_are_separate_batches_of_few_files(spark, scratch):
    store = os.path.join(scratch, "store")
    odd = FACTS + [("", 1, 1, "Hospital A", 1, 1, 1, 0)]
    t = _tables(spark, odd)
    spread = dataclasses.replace(t, clinic_stats=t.clinic_stats.repartition(6))
    stored = incremental.append_clinic_stats_batches(spread, store, batches_per_commit=1)
    assert_same_rows(spark_rows(stored), odd)
    assert len(stored.inputFiles()) == len({row[0] for row in odd})


def test_merge_summary_equals_batch_report_and_replay_changes_nothing(spark, scratch):
    t = _tables(spark)
    store = os.path.join(scratch, "summary")
    expected = spark_rows(summaries.hospital_diagnosis_summary(t))
    merged = incremental.merge_hospital_diagnosis_summary(t, store, batches_per_commit=1)
    assert_same_rows(spark_rows(merged), expected)
    replay = incremental.merge_hospital_diagnosis_summary(t, store)
    assert_same_rows(spark_rows(replay), expected)
    assert len(applied_batches(spark, store)) == 3


def test_merge_after_a_stop_adds_only_missing_batches(spark, scratch):
    t = _tables(spark)
    store = os.path.join(scratch, "summary")
    partial = dataclasses.replace(t, clinic_stats=t.clinic_stats.where(F.col("period") == "2023-02"))
    incremental.merge_hospital_diagnosis_summary(partial, store)
    merged = incremental.merge_hospital_diagnosis_summary(t, store)
    assert_same_rows(spark_rows(merged), spark_rows(summaries.hospital_diagnosis_summary(t)))


def test_incremental_region_mortality_equals_batch(spark, scratch):
    t = _tables(spark)
    store = os.path.join(scratch, "regions")
    got = incremental.incremental_region_mortality(t, store, batches_per_commit=2)
    assert_same_rows(spark_rows(got), spark_rows(mortality.region_mortality(t)))
    assert [r.region for r in got.collect()] == ["Sul", "Norte", "Centro"]


def test_quarantine_split_partitions_the_input(spark, scratch):
    t = _tables(spark)
    accepted, quarantined = incremental.split_quarantine(t, os.path.join(scratch, "q"))
    assert accepted.count() + quarantined.count() == len(FACTS)
    assert_same_rows(
        spark_rows(accepted.unionByName(quarantined.select(*FACT_COLUMNS))), FACTS
    )
    assert_same_rows(spark_rows(quarantined), spark_rows(quality.quarantined_rows(t)))
    assert {r.reason for r in quarantined.collect()} == {"unknown_hospital"}


def test_quarantine_with_shuffled_joins_spreads_null_keys(spark, scratch):
    # Made-up fact rows: a patient that is not listed, and many without any.
    facts = FACTS + [("2023-03", 99, 1, "Hospital A", 1, 1, 1, 1)]
    facts += [("2023-03", None, 1, "Hospital A", i, 1, 1, 0) for i in range(200)]
    t = _tables(spark, facts)
    expected = spark_rows(quality.quarantine_reasons(t))
    limits = ["spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.autoBroadcastJoinThreshold"]
    earlier = {name: spark.conf.get(name, None) for name in limits}
    try:
        for name in limits:
            spark.conf.set(name, "-1")
        shuffled = quality.quarantine_reasons(t)
        assert_same_rows(spark_rows(shuffled), expected)
        reasons = {r.patient_id: r.reason for r in shuffled.collect() if r.period == "2023-03"}
        assert reasons == {99: "unknown_patient_id", None: "null_patient_id"}
        spark.conf.set("spark.sql.adaptive.enabled", "false")
        flagged = quality._flag_listed(t, t.clinic_stats, "patient_id", "patients").where("patient_id is null")
        dealt = flagged.select(F.spark_partition_id()).distinct()
        assert len(dealt.collect()) > 1
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
        for name, value in earlier.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def test_quarantine_never_sorts_the_facts(spark, capsys):
    # Made-up rows; with a limit of 0 rows every dimension counts as large.
    facts = FACTS + [("2023-03", 99, None, "Hospital A", 1, 1, 1, 1), (None, None, 98, None, 1, 1, 1, 1)]
    small = _tables(spark, facts)
    large = dataclasses.replace(small, broadcast_row_limit=0, _small={})
    quality.quarantine_reasons(large).explain()
    plan = capsys.readouterr().out
    assert plan.count("ShuffledHashJoin") == 3 and "SortMergeJoin" not in plan
    assert_same_rows(spark_rows(quality.quarantine_reasons(large)), spark_rows(quality.quarantine_reasons(small)))


def test_quarantine_leaves_facts_in_place_when_few_keys_are_unlisted(spark, capsys):
    # Made-up rows; every checked dimension has more rows than the limit.
    facts = FACTS + [("2023-03", 99, None, "Hospital A", 1, 1, 1, 1), (None, None, 98, None, 1, 1, 1, 1)]
    small = _tables(spark, facts)
    large = dataclasses.replace(small, broadcast_row_limit=3, _small={})
    quality.quarantine_reasons(large).explain()
    plan = capsys.readouterr().out
    assert plan.count("BroadcastHashJoin") == 3 and "hashpartitioning" not in plan
    assert_same_rows(spark_rows(quality.quarantine_reasons(large)), spark_rows(quality.quarantine_reasons(small)))


def _delivered(t, spark, rows):
    return dataclasses.replace(t, clinic_stats=spark.createDataFrame(rows, CLINIC_STATS))


def test_resent_months_replace_what_was_stored(spark, scratch):
    t = _tables(spark)
    store = os.path.join(scratch, "restated")
    # Made-up first delivery: February has higher figures, and a pair that is taken back.
    wrong = [(*r[:4], *(v and v + 50 for v in r[4:])) if r[0] == "2023-02" else r for r in FACTS]
    wrong += [("2023-02", 1, 4, "Hospital E", 9, 9, 9, 9), ("2023-02", 1, 4, "Hospital B", None, None, None, None)]
    first = incremental.restate_hospital_diagnosis_summary(_delivered(t, spark, wrong), store)
    assert_same_rows(spark_rows(first), spark_rows(summaries.hospital_diagnosis_summary(_delivered(t, spark, wrong))))
    expected = spark_rows(summaries.hospital_diagnosis_summary(t))
    february = _delivered(t, spark, [r for r in FACTS if r[0] == "2023-02"])
    for _ in range(2):
        assert_same_rows(spark_rows(incremental.restate_hospital_diagnosis_summary(february, store)), expected)
    stored = spark.read.schema(CLINIC_STATS).parquet(os.path.join(store, "facts", "data"))
    assert_same_rows(spark_rows(stored.select(*FACT_COLUMNS)), FACTS)


def test_a_month_whose_rows_all_drop_out_leaves_the_summary(spark, scratch):
    t = _tables(spark)
    store = os.path.join(scratch, "restated")
    incremental.restate_hospital_diagnosis_summary(t, store)
    unlisted = [("2023-01", 1, 1, "Unknown", 5, 5, 5, 5), (None, 1, 2, "Unknown", 5, 5, 5, 5)]
    left = incremental.restate_hospital_diagnosis_summary(_delivered(t, spark, unlisted), store)
    february = _delivered(t, spark, [r for r in FACTS if r[0] == "2023-02"])
    assert_same_rows(spark_rows(left), spark_rows(summaries.hospital_diagnosis_summary(february)))


def test_a_stopped_restatement_is_made_good_by_the_next_try(spark, scratch, monkeypatch):
    t = _tables(spark)
    store = os.path.join(scratch, "restated")
    wrong = [(*r[:2], 4, *r[3:]) if r[0] == "2023-01" else r for r in FACTS]
    before = spark_rows(incremental.restate_hospital_diagnosis_summary(_delivered(t, spark, wrong), store))

    def stop(*_):
        raise KeyboardInterrupt

    january = _delivered(t, spark, [r for r in FACTS if r[0] == "2023-01"])
    with monkeypatch.context() as patched:
        patched.setattr(batches, "_record", stop)
        with pytest.raises(KeyboardInterrupt):
            batches.restate_deltas(
                incremental.hospital_diagnosis_deltas(january), os.path.join(store, "hospital_diagnosis"), "period",
                ["hospital", "diagnosis"], incremental._SUMMARY, january.clinic_stats,
            )
    nothing = _delivered(t, spark, [])
    assert_same_rows(spark_rows(incremental.restate_hospital_diagnosis_summary(nothing, store)), before)
    after = incremental.restate_hospital_diagnosis_summary(january, store)
    assert_same_rows(spark_rows(after), spark_rows(summaries.hospital_diagnosis_summary(t)))
