"""Reports on the small edge fixture, checked against answers worked out by hand."""

from __future__ import annotations

import pytest

from caresight.plans import cohorts, listings, mortality, rankings, statistics, summaries

A, B, D, E, EV = "Hospital A", "Hospital B", "Hospital D", "Hospital E", "Hospital Évora"


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_table_counts(edge):
    assert rows(listings.table_counts(edge)) == [(3, 9, 4, 4, 5, 4)]


def test_table_counts_of_empty_tables_is_one_row_of_zeros(spark):
    from conftest import make_tables

    empty = make_tables(spark, facts=[], regions=[], hospitals=[], diagnoses=[], periods=[], patients=[])
    assert rows(listings.table_counts(empty)) == [(0, 0, 0, 0, 0, 0)]


def test_hospital_diagnosis_summary_sorted(edge):
    assert rows(summaries.hospital_diagnosis_summary(edge)) == [
        (A, "Fratura", 0, 0, 5, 0),
        (A, "Gripe", 22, 35, 4, 2),
        (B, "Fratura", 7, 30, 1, 2),
        (D, "Fratura", 0, 0, 4, 0),
        (EV, "Gripe", 5, 9, 2, 3),
    ]


def test_variety_counts_ids_sharing_a_description(edge):
    got = {(r.hospital, r.diagnosis): r.n_diagnosis_ids for r in summaries.hospital_diagnosis_variety(edge).collect()}
    assert got[(A, "Gripe")] == 2
    assert all(v == 1 for k, v in got.items() if k != (A, "Gripe"))


@pytest.mark.parametrize(
    "pattern, hospitals",
    [("hospital a", {A}), ("HOSPITAL Évora", {EV}), ("hospital évora", set()), ("hospital _", {A, B, D})],
)
def test_hospital_profile_ascii_case_only(edge, pattern, hospitals):
    assert {r.hospital for r in summaries.hospital_profile(edge, pattern).collect()} == hospitals


def test_hospital_region_first_match(edge):
    assert rows(summaries.hospital_region(edge, "hospital _")) == [("Norte",)]
    assert rows(summaries.hospital_region(edge, "nowhere")) == []


def test_hospital_page_repeats_page_region(edge):
    page = rows(summaries.hospital_page(edge, "hospital _"))
    assert {r[0] for r in page} == {A, B, D}
    assert {r[-1] for r in page} == {"Norte"}


def test_region_totals_order(edge):
    assert rows(summaries.region_totals(edge)) == [
        ("Norte", 4, 29, 10, 92),
        ("Sul", 3, 5, 2, 9),
        ("Centro", 0, 0, 4, 0),
    ]


def test_region_mortality_rates_and_unweighted_mean(edge):
    got = rows(mortality.region_mortality(edge))
    assert [r[0] for r in got] == ["Sul", "Norte", "Centro"]
    assert got[0][3] == pytest.approx(0.6)
    assert got[1][3] == pytest.approx(4 / 29)
    assert got[2][3] is None
    assert all(r[4] == pytest.approx((0.6 + 4 / 29) / 2) for r in got)


def test_peak_admissions_by_age_takes_smallest_gender_on_ties(edge):
    got = rows(rankings.peak_admissions_by_age(edge))
    assert len(got) == 6
    assert ("Gripe", "F", 10, "0-17") in got
    assert [r[3] for r in got] == sorted(r[3] for r in got)


def test_unserved_diagnoses_is_grid_minus_served(edge):
    got = rows(cohorts.unserved_diagnoses(edge))
    assert len(got) == 10
    assert (A, "Fratura", None) not in got
    assert (E, "Asma", None) in got


def test_outpatient_admission_ratio(edge):
    got = rows(cohorts.outpatient_admission_ratio(edge))
    assert len(got) == 6
    assert ("Fratura", "0-17", 1, 0, None) in got
    assert ("Fratura", "65+", 1, 7, 0) in got
    assert ("Gripe", "65+", 1, 1, 1) in got


def test_top_patient_per_diagnosis(edge):
    assert rows(rankings.top_patient_per_diagnosis(edge)) == [
        (1, "Gripe", "0-17", 10),
        (4, "Fratura", "65+", 4),
    ]


def test_zero_admission_diagnoses(edge):
    assert rows(cohorts.zero_admission_diagnoses(edge)) == [(A, 2, "Fratura"), (D, 2, "Fratura")]


def test_peak_death_period_breaks_ties_by_period(edge):
    assert set(rows(rankings.peak_death_period(edge))) == {
        (A, "2023-01", 1),
        (B, "2023-01", 2),
        (D, "2023-02", 0),
        (EV, "2023-01", 3),
    }


def test_hospitals_per_region(edge):
    assert set(rows(listings.hospitals_per_region(edge))) == {("Norte", 2), ("Sul", 2), ("Centro", 1)}


def test_outpatient_dominant_cohorts(edge):
    assert set(rows(cohorts.outpatient_dominant_cohorts(edge))) == {
        ("0-17", "Fratura", D, 1, 0),
        ("18-64", "Fratura", A, 1, 0),
    }


def test_stay_stats_by_age(edge):
    got = {r[0]: r[1:] for r in rows(statistics.stay_stats_by_age(edge))}
    assert got["0-17"] == pytest.approx((16.0, 9, 13.057565), rel=1e-6)
    assert got["18-64"] == pytest.approx((3.5, 0, 3.5))
    assert got["65+"] == pytest.approx((16.0, 2, 11.430952), rel=1e-6)


def test_diagnosis_age_counts_add_up_to_joined_rows(edge):
    got = rows(summaries.diagnosis_age_counts(edge))
    assert ("Gripe", "0-17", 3) in got and ("Fratura", "65+", 2) in got
    assert sum(r[2] for r in got) == 9


def test_average_stay_by_diagnosis_truncates(edge):
    assert set(rows(summaries.average_stay_by_diagnosis(edge))) == {("Fratura", 7, 30, 4), ("Gripe", 28, 73, 2)}


def test_deaths_by_period_keeps_orphan_hospital(edge):
    got = rows(summaries.deaths_by_period(edge))
    assert len(got) == 8
    assert ("2023-01", "Unknown", "Gripe", 0) in got


def test_monthly_region_admissions_order(edge):
    got = [(p, r, round(v, 6)) for p, r, v in rows(summaries.monthly_region_admissions(edge))]
    assert got == [
        ("2023-01", "Sul", 5.0),
        ("2023-01", "Norte", 5.333333),
        ("2023-02", "Centro", 0.0),
        ("2023-02", "Norte", 4.333333),
    ]


def test_modal_age_band(edge):
    assert rows(rankings.modal_age_band(edge)) == [("Fratura", "65+", 2), ("Gripe", "0-17", 3)]


def test_no_pair_is_both_unserved_and_zero_admission(edge):
    unserved = {(r[0], r[1]) for r in rows(cohorts.unserved_diagnoses(edge))}
    zero = {(r[0], r[2]) for r in rows(cohorts.zero_admission_diagnoses(edge))}
    assert not unserved & zero


def test_results_survive_repartitioning(spark, edge):
    import dataclasses

    shuffled = dataclasses.replace(edge, clinic_stats=edge.clinic_stats.repartition(5), _small={})
    for report in (rankings.peak_death_period, rankings.top_patient_per_diagnosis, statistics.stay_stats_by_age):
        assert sorted(rows(report(shuffled)), key=str) == sorted(rows(report(edge)), key=str)


def test_empty_facts_give_no_rows(spark):
    from conftest import make_tables

    empty = make_tables(spark, facts=[])
    for report in (summaries.hospital_diagnosis_summary, mortality.region_mortality, statistics.stay_stats_by_age):
        assert rows(report(empty)) == []


def test_hospital_month_over_month(edge):
    from caresight.plans import trends

    got = [r for r in rows(trends.hospital_month_over_month(edge)) if r[0] == A]
    assert got == [(A, "2023-01", 12, None, None, None), (A, "2023-02", 10, "2023-01", 12, -2)]


def test_region_age_mix_shares_add_up(edge):
    from caresight.plans import trends

    got = rows(trends.region_age_mix(edge))
    norte = {r[1]: r for r in got if r[0] == "Norte"}
    assert norte["0-17"][2] == 20 and norte["65+"][2] == 7 and norte["18-64"][2] == 2
    assert sum(r[4] for r in norte.values()) == pytest.approx(1.0)
    assert [r[4] for r in got if r[0] == "Centro"] == [None]


def test_reporting_completeness_and_longest_gap(edge):
    from caresight.plans import trends

    got = {r[0]: r[1:] for r in rows(trends.reporting_completeness(edge))}
    assert got[A] == (3, 2, pytest.approx(2 / 3), 1)
    assert got[D] == (3, 1, pytest.approx(1 / 3), 1)
    assert got[E] == (3, 0, 0.0, 3)
    assert "Unknown" not in got


def test_diagnosis_seasonality(edge):
    from caresight.plans import trends

    assert set(rows(trends.diagnosis_seasonality(edge))) == {
        ("Gripe", "01", 18.0, 1),
        ("Gripe", "02", 10.0, 1),
        ("Fratura", "01", 4.0, 1),
        ("Fratura", "02", 3.0, 1),
    }


def test_hospital_outlier_months(spark, edge):
    from conftest import make_tables
    from caresight.plans import trends

    assert rows(trends.hospital_outlier_months(edge)) == []
    # Made-up rows: ten ordinary months and one month with a hundred times more.
    facts = [(f"2022-{m:02d}", 1, 1, "Hospital A", 10, 10, 0, 0) for m in range(1, 11)]
    facts.append(("2022-11", 1, 1, "Hospital A", 1000, 10, 0, 0))
    got = rows(trends.hospital_outlier_months(make_tables(spark, facts=facts)))
    assert [(r[0], r[1], r[2]) for r in got] == [("Hospital A", "2022-11", 1000)]
    assert got[0][5] == pytest.approx(900 / 81000**0.5)


def test_returning_patients_by_region(edge):
    from caresight.plans import trends

    assert set(rows(trends.returning_patients_by_region(edge))) == {
        ("Norte", "2023-01", 3, 0),
        ("Norte", "2023-02", 3, 2),
        ("Sul", "2023-01", 1, 0),
        ("Centro", "2023-02", 1, 0),
    }
