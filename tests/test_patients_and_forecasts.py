"""Case mix, comorbidity, readmission, repaired names and forecasts on made-up facts."""

from __future__ import annotations

import dataclasses
import math
import os
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from caresight.plans import forecasts, mortality, patients, quality
from caresight.plans.common import month_number
from caresight.sources import load_tables
from conftest import EDGE_FACTS, make_tables


def test_expected_deaths_add_up_to_observed_ones(spark):
    facts = EDGE_FACTS + [("2023-01", 1, 1, "Hospital B", 10, 20, 1, 9), ("2023-01", 4, 4, "Hospital D", 0, 0, 0, 5)]
    found = {r.hospital: r for r in mortality.case_mix_adjusted_mortality(make_tables(spark, facts=facts)).collect()}
    assert sum(r.expected_deaths for r in found.values()) == pytest.approx(sum(r.observed_deaths for r in found.values()))
    # Flu in women under 18: 13 deaths in 25 admissions; fractures over 65: 2 in 7.
    assert found["Hospital B"].expected_deaths == pytest.approx(10 * 13 / 25 + 7 * 2 / 7)
    assert found["Hospital B"].mortality_ratio == pytest.approx(11 / 7.2)
    assert "Hospital D" not in found  # none of its strata has admissions


def test_pairs_equal_a_count_over_all_patients(spark):
    # Made-up ids, descriptions and facts: one patient has hundreds of rows and nearly every
    # diagnosis, and ids share descriptions.
    names = {i: None if i == 7 else f"d{i % 23:02d}" for i in range(40)}
    held = {p: {(p * i) % 37 for i in range(p % 6)} for p in range(60)} | {99: set(range(38))}
    facts = [("2023-01", p, d, "x", 1, 1, 1, 0) for p, ds in held.items() for d in ds for _ in range(9 if p == 99 else 1)]
    t = make_tables(spark, facts=facts + [("2023-01", None, 1, "x", 1, 1, 1, 0)], diagnoses=[(i, "c", n) for i, n in names.items()])
    known = {p: {names[d] for d in ds} - {None} for p, ds in held.items()}
    alone = Counter(n for ns in known.values() for n in ns)
    both = Counter(pair for ns in known.values() for pair in combinations(sorted(ns), 2))
    everyone = sum(bool(ns) for ns in known.values())
    found = patients.comorbid_diagnosis_pairs(t).collect()
    assert {tuple(r)[:5] for r in found} == {(a, b, n, alone[a], alone[b]) for (a, b), n in both.items()}
    assert len(found) == len(both)
    assert all(r.lift == pytest.approx(r.n_patients * everyone / (r.n_patients_a * r.n_patients_b)) for r in found)


@pytest.mark.parametrize(("largest_square", "rows_per_pair"), [(300, False), (299, True)])
def test_pairs_of_few_ids_are_counted_where_the_sets_are(spark, largest_square, rows_per_pair):
    sets = [[i for i in range(0, 900, 3) if i % (p + 1) == 0] for p in range(8)] + [[], [897]]
    known = spark.range(0, 900, 3)
    found = patients.pair_counts(spark.createDataFrame([(s,) for s in sets], "ids array<bigint>"), known, largest_square)
    expected = Counter(pair for s in sets for pair in combinations(s, 2))
    assert {(r.a, r.b): r.n_patients for r in found.collect()} == expected
    assert ("Generate" in found._jdf.queryExecution().toString()) == rows_per_pair


def test_readmission_curve_with_an_unfinished_interval(spark):
    # Lengths 1 and 2, and 1 without a readmission.
    visits = [(1, "2022-12"), (1, "2023-01"), (2, "2022-11"), (2, "2023-01"), (3, "2022-12")]
    facts = [(m, p, 4 if m != "2023-01" else 2, "x", 1, 1, 0, 0) for p, m in visits] + [("2023-01", 3, 4, "x", 0, 1, 0, 0), ("2023-1", 3, 4, "x", 9, 1, 0, 0)]
    found = [tuple(r) for r in patients.readmission_curves(make_tables(spark, facts=facts * 2)).orderBy("months").collect()]
    assert [r[:4] for r in found] == [("Asma", 1, 3, 1), ("Asma", 2, 1, 1)]
    assert [r[4] for r in found] == pytest.approx([2 / 3, 0])


def test_names_are_repaired_without_moving_the_facts(spark, capsys):
    key = "spark.sql.autoBroadcastJoinThreshold"
    saved = spark.conf.get(key)
    spark.conf.set(key, "-1")
    try:
        quality.repaired_hospital_names(make_tables(spark)).explain()
    finally:
        spark.conf.set(key, saved)
    plan = capsys.readouterr().out
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_names_are_repaired_once_and_for_all(spark):
    # Made-up names; two listed ones differ only in case.
    listed = ["Hospital São João", "Clínica Sul", "clínica sul", "Straße"]
    reported = ["Hospital São João", "  HOSPITAL SÃO JOÃO ", "Hospital Sao Joao", "CLÍNICA SUL", "clínica sul", "STRASSE", "", None, "\tStraße"]
    expected = ["Hospital São João"] * 2 + ["Hospital Sao Joao", "CLÍNICA SUL", "clínica sul", "Straße", "", None, "\tStraße"]
    facts = [("2023-01", i, 1, name, 1, None, 1, 0) for i, name in enumerate(reported)]
    t = make_tables(spark, facts=facts * 3, hospitals=[(name, "Norte") for name in listed])
    once = quality.repaired_hospital_names(t)
    assert Counter((r.patient_id, r.hospital, r.reported_hospital) for r in once.collect()) == Counter(
        {(i, name, reported[i]): 3 for i, name in enumerate(expected)}
    )
    again = quality.repaired_hospital_names(dataclasses.replace(t, clinic_stats=once.drop("reported_hospital")))
    assert Counter(r.hospital for r in again.collect()) == Counter(expected * 3)


@pytest.mark.parametrize("size", ["sf0.001", "sf0.01"])
def test_forecast_beats_repeating_the_last_year(spark, size):
    t = load_tables(spark, os.path.join(os.environ["TEST_DATA_DIR"], size))
    rows = t.clinic_stats.withColumn("month", month_number())
    last = rows.agg(F.max("month")).first()[0]
    known = dataclasses.replace(t, clinic_stats=rows.where(F.col("month") <= last - 12).drop("month"))
    regions = t.hospitals.join(t.regions, "region")
    actual = Counter()
    for r in rows.join(regions, "hospital").groupBy("region", "month").agg(F.sum("admissions").alias("n")).collect():
        if r.month is not None:
            actual[r.region, r.month] += r.n or 0
    found = forecasts.forecast_region_admissions(known).withColumn("month", month_number()).collect()
    assert {r.month for r in found} == set(range(last - 11, last + 1)) and len(found) == 12 * len({r.region for r in found})
    error = sum(abs(r.forecast - actual[r.region, r.month]) for r in found)
    repeated = sum(abs(actual[r.region, r.month - 12] - actual[r.region, r.month]) for r in found)
    assert error < 0.9 * repeated


def test_forecast_from_few_months(spark):
    made_up = [("2023-02", 1, 1, "Hospital A", 6, 1, 1, 1), ("2023-03", 1, 1, "Hospital A", 0, 1, 1, 1), ("2023-13", 1, 1, "Hospital A", 9, 1, 1, 1)]
    found = forecasts.forecast_region_admissions(make_tables(spark, facts=made_up)).orderBy("period").collect()
    assert [r.period for r in found] == [f"2023-{m:02d}" for m in range(4, 13)] + ["2024-01", "2024-02", "2024-03"]
    assert all(r.forecast == pytest.approx(3) and r.region == "Norte" for r in found)
    falling = [(f"{y}-{m:02d}", 1, 1, "Hospital A", 30 - 14 * (y - 2020), 1, 1, 1) for y in (2020, 2021, 2022) for m in range(1, 13)]
    found = forecasts.forecast_region_admissions(make_tables(spark, facts=falling)).collect()
    assert len(found) == 12 and all(r.forecast == 0 and not math.isnan(r.forecast) for r in found)
    assert forecasts.forecast_region_admissions(make_tables(spark, facts=[])).count() == 0
