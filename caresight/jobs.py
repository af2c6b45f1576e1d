"""Ready-to-run jobs: each opens the six tables in a folder and returns one report.

Every job takes a ``SparkSession`` and the folder that holds the tables as
``<name>.parquet`` (or ``<name>.csv`` with ``fmt="csv"``) and returns a lazy
DataFrame, except the jobs that deliver or maintain stored tables, which write
first and return the stored result read back.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from caresight.batch import run_report_batch
from caresight.model import CLINIC_STATS, DIMENSION_KEYS, Tables
from caresight.plans import (
    approximate,
    cohorts,
    forecasts,
    listings,
    mortality,
    networks,
    outbreaks,
    patients,
    quality,
    rankings,
    statistics,
    summaries,
    trends,
    wards,
)
from caresight.plans import incremental
from caresight.plans import sql as sql_plans
from caresight.sources import load_tables, read_report, read_table, table_path, write_report as write_to
from caresight.workspace import fresh_folder

# Patterns used when a caller gives none: the hospital-page examples of the
# batch report and a diagnosis search example.
PROFILE_PATTERN = "hospital de s_o%"
REGION_PATTERN = "centro hospitalar%"
DIAGNOSIS_PATTERN = "pneumonia%"

# Example statement for run_sql: activity per hospital above an admissions floor.
EXAMPLE_SQL = (
    "SELECT hospital, COUNT(*) AS n_rows, SUM(admissions) AS total_admissions "
    "FROM clinic_stats WHERE admissions > ? GROUP BY hospital"
)


def tables(spark: SparkSession, folder: str, fmt: str = "parquet") -> Tables:
    return load_tables(spark, folder, fmt)


# Listings and counts


def load_clinic_tables(spark: SparkSession, folder: str, fmt: str = "parquet") -> DataFrame:
    """Opens the six tables under their declared schemas; returns the fact table as stored.

    The dimension tables are read through, so an unreadable value in any of them fails
    the job here and not in a later report; the facts are checked as they are read.
    """
    t = tables(spark, folder, fmt)
    for name in DIMENSION_KEYS:
        t.table(name).write.format("noop").mode("overwrite").save()
    return t.clinic_stats


def list_patients(spark: SparkSession, folder: str) -> DataFrame:
    return listings.list_patients(tables(spark, folder))


def list_periods(spark: SparkSession, folder: str) -> DataFrame:
    return listings.list_periods(tables(spark, folder))


def list_regions(spark: SparkSession, folder: str) -> DataFrame:
    return listings.list_regions(tables(spark, folder))


def list_diagnoses(spark: SparkSession, folder: str) -> DataFrame:
    return listings.list_diagnoses(tables(spark, folder))


def list_hospitals(spark: SparkSession, folder: str) -> DataFrame:
    return listings.list_hospitals(tables(spark, folder))


def list_clinic_stats(
    spark: SparkSession, folder: str, output: str | None = None, fmt: str = "parquet"
) -> DataFrame:
    """Writes the whole fact table to ``output`` and returns the folder read back."""
    output = output or fresh_folder(spark, "clinic_stats")
    write_to(listings.list_clinic_stats(tables(spark, folder)), output, fmt)
    return read_report(spark, output, CLINIC_STATS, fmt)


def table_counts(spark: SparkSession, folder: str) -> DataFrame:
    return listings.table_counts(tables(spark, folder))


def hospitals_per_region(spark: SparkSession, folder: str) -> DataFrame:
    return listings.hospitals_per_region(tables(spark, folder))


def diagnosis_search(spark: SparkSession, folder: str, pattern: str = DIAGNOSIS_PATTERN) -> DataFrame:
    return listings.diagnosis_search(tables(spark, folder), pattern)


def run_sql(
    spark: SparkSession,
    folder: str,
    sql: str = EXAMPLE_SQL,
    args: Sequence[object] | None = (0,),
) -> DataFrame:
    return sql_plans.run_sql(tables(spark, folder), sql, args)


def write_report(
    spark: SparkSession, folder: str, output: str | None = None, fmt: str = "parquet"
) -> DataFrame:
    """Writes the hospital and diagnosis summary to ``output``; returns it read back."""
    report = summaries.hospital_diagnosis_summary(tables(spark, folder))
    output = output or fresh_folder(spark, "hospital_diagnosis_summary")
    write_to(report, output, fmt)
    return read_report(spark, output, report.schema, fmt)


# Summaries


def hospital_diagnosis_summary(spark: SparkSession, folder: str) -> DataFrame:
    return summaries.hospital_diagnosis_summary(tables(spark, folder))


def hospital_diagnosis_variety(spark: SparkSession, folder: str) -> DataFrame:
    return summaries.hospital_diagnosis_variety(tables(spark, folder))


def hospital_profile(spark: SparkSession, folder: str, pattern: str = PROFILE_PATTERN) -> DataFrame:
    return summaries.hospital_profile(tables(spark, folder), pattern)


def hospital_region(spark: SparkSession, folder: str, pattern: str = REGION_PATTERN) -> DataFrame:
    return summaries.hospital_region(tables(spark, folder), pattern)


def hospital_page(spark: SparkSession, folder: str, pattern: str = PROFILE_PATTERN) -> DataFrame:
    return summaries.hospital_page(tables(spark, folder), pattern)


def region_totals(spark: SparkSession, folder: str) -> DataFrame:
    return summaries.region_totals(tables(spark, folder))


def deaths_by_period(spark: SparkSession, folder: str) -> DataFrame:
    return summaries.deaths_by_period(tables(spark, folder))


def period_totals(spark: SparkSession, folder: str) -> DataFrame:
    return summaries.period_totals(tables(spark, folder))


def diagnosis_code_totals(spark: SparkSession, folder: str) -> DataFrame:
    return summaries.diagnosis_code_totals(tables(spark, folder))


def average_stay_by_diagnosis(spark: SparkSession, folder: str) -> DataFrame:
    return summaries.average_stay_by_diagnosis(tables(spark, folder))


def diagnosis_age_counts(spark: SparkSession, folder: str) -> DataFrame:
    return summaries.diagnosis_age_counts(tables(spark, folder))


def monthly_region_admissions(spark: SparkSession, folder: str) -> DataFrame:
    return summaries.monthly_region_admissions(tables(spark, folder))


def yearly_deaths_by_hospital(spark: SparkSession, folder: str) -> DataFrame:
    return summaries.yearly_deaths_by_hospital(tables(spark, folder))


def hospital_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    return summaries.hospital_scorecard(tables(spark, folder))


def patient_activity_summary(spark: SparkSession, folder: str) -> DataFrame:
    return summaries.patient_activity_summary(tables(spark, folder))


def distinct_patients_by_hospital_period(spark: SparkSession, folder: str) -> DataFrame:
    return summaries.distinct_patients_by_hospital_period(tables(spark, folder))


def region_diagnosis_share(spark: SparkSession, folder: str) -> DataFrame:
    return summaries.region_diagnosis_share(tables(spark, folder))


# Mortality


def region_mortality(spark: SparkSession, folder: str) -> DataFrame:
    return mortality.region_mortality(tables(spark, folder))


def hospital_mortality(spark: SparkSession, folder: str) -> DataFrame:
    return mortality.hospital_mortality(tables(spark, folder))


def region_period_mortality(spark: SparkSession, folder: str) -> DataFrame:
    return mortality.region_period_mortality(tables(spark, folder))


def mortality_by_age_gender(spark: SparkSession, folder: str) -> DataFrame:
    return mortality.mortality_by_age_gender(tables(spark, folder))


# Rankings


def above_mean_admission_rows(spark: SparkSession, folder: str) -> DataFrame:
    return rankings.above_mean_admission_rows(tables(spark, folder))


def peak_admissions_by_age(spark: SparkSession, folder: str) -> DataFrame:
    return rankings.peak_admissions_by_age(tables(spark, folder))


def top_patient_per_diagnosis(spark: SparkSession, folder: str) -> DataFrame:
    return rankings.top_patient_per_diagnosis(tables(spark, folder))


def peak_death_period(spark: SparkSession, folder: str) -> DataFrame:
    return rankings.peak_death_period(tables(spark, folder))


def modal_age_band(spark: SparkSession, folder: str) -> DataFrame:
    return rankings.modal_age_band(tables(spark, folder))


def top_hospital_per_diagnosis(spark: SparkSession, folder: str) -> DataFrame:
    return rankings.top_hospital_per_diagnosis(tables(spark, folder))


def peak_admission_period_by_region(spark: SparkSession, folder: str) -> DataFrame:
    return rankings.peak_admission_period_by_region(tables(spark, folder))


def hospital_rank_in_region(spark: SparkSession, folder: str) -> DataFrame:
    return rankings.hospital_rank_in_region(tables(spark, folder))


# Cohorts and gaps


def outpatient_admission_ratio(spark: SparkSession, folder: str) -> DataFrame:
    return cohorts.outpatient_admission_ratio(tables(spark, folder))


def outpatient_dominant_cohorts(spark: SparkSession, folder: str) -> DataFrame:
    return cohorts.outpatient_dominant_cohorts(tables(spark, folder))


def zero_admission_diagnoses(spark: SparkSession, folder: str) -> DataFrame:
    return cohorts.zero_admission_diagnoses(tables(spark, folder))


def unserved_diagnoses(spark: SparkSession, folder: str) -> DataFrame:
    return cohorts.unserved_diagnoses(tables(spark, folder))


def missing_hospital_periods(spark: SparkSession, folder: str) -> DataFrame:
    return cohorts.missing_hospital_periods(tables(spark, folder))


def multi_hospital_patients(spark: SparkSession, folder: str) -> DataFrame:
    return cohorts.multi_hospital_patients(tables(spark, folder))


# Statistics


def stay_stats_by_age(spark: SparkSession, folder: str) -> DataFrame:
    return statistics.stay_stats_by_age(tables(spark, folder))


def stay_stats_by_hospital(spark: SparkSession, folder: str) -> DataFrame:
    return statistics.stay_stats_by_hospital(tables(spark, folder))


def lower_median_stay_by_diagnosis(spark: SparkSession, folder: str) -> DataFrame:
    return statistics.lower_median_stay_by_diagnosis(tables(spark, folder))


# Data quality


def validate_clinic_stats(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Writes the check table to ``output`` and returns it read back."""
    checks = quality.validate_clinic_stats(tables(spark, folder))
    output = output or fresh_folder(spark, "clinic_stats_checks")
    write_to(checks, output)
    return read_report(spark, output, checks.schema)


def quarantine_clinic_stats(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Writes accepted and quarantined rows in one pass; returns the quarantine table."""
    output = output or fresh_folder(spark, "clinic_stats_quarantine")
    _, quarantined = incremental.split_quarantine(tables(spark, folder), output)
    return quarantined


def repair_hospital_names(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Writes the fact table with repaired hospital names to ``output``; returns it read back."""
    repaired = quality.repaired_hospital_names(tables(spark, folder))
    output = output or fresh_folder(spark, "clinic_stats_repaired")
    write_to(repaired, output)
    return read_report(spark, output, repaired.schema)


def duplicate_fact_rows(spark: SparkSession, folder: str) -> DataFrame:
    return quality.duplicate_fact_rows(tables(spark, folder))


def orphan_fact_keys(spark: SparkSession, folder: str) -> DataFrame:
    return quality.orphan_fact_keys(tables(spark, folder))


def dimension_key_checks(spark: SparkSession, folder: str) -> DataFrame:
    return quality.dimension_key_checks(tables(spark, folder))


def period_coverage(spark: SparkSession, folder: str) -> DataFrame:
    return quality.period_coverage(tables(spark, folder))


# Approximate


def approx_distinct_patients_by_hospital(spark: SparkSession, folder: str) -> DataFrame:
    return approximate.approx_distinct_patients_by_hospital(tables(spark, folder))


def approx_distinct_patients_by_region_period(spark: SparkSession, folder: str) -> DataFrame:
    return approximate.approx_distinct_patients_by_region_period(tables(spark, folder))


def approx_median_stay_by_age(spark: SparkSession, folder: str) -> DataFrame:
    return approximate.approx_median_stay_by_age(tables(spark, folder))


def approx_stay_quantiles_by_diagnosis(spark: SparkSession, folder: str) -> DataFrame:
    return approximate.approx_stay_quantiles_by_diagnosis(tables(spark, folder))


def heavy_hitter_diagnoses(spark: SparkSession, folder: str) -> DataFrame:
    return approximate.heavy_hitter_diagnoses(tables(spark, folder))


# Batch loads and merges


def append_clinic_stats_batches(
    spark: SparkSession, folder: str, store: str | None = None, batches_per_commit: int | None = None
) -> DataFrame:
    """Loads the facts into ``store`` one period batch per partition; returns the stored table."""
    store = store or fresh_folder(spark, "clinic_stats_store")
    return incremental.append_clinic_stats_batches(tables(spark, folder), store, batches_per_commit)


def merge_hospital_diagnosis_summary(
    spark: SparkSession, folder: str, store: str | None = None, batches_per_commit: int | None = None
) -> DataFrame:
    """Merges period batches into a stored hospital and diagnosis summary; returns it."""
    store = store or fresh_folder(spark, "hospital_diagnosis_store")
    return incremental.merge_hospital_diagnosis_summary(tables(spark, folder), store, batches_per_commit)


def incremental_region_mortality(
    spark: SparkSession, folder: str, store: str | None = None, batches_per_commit: int | None = None
) -> DataFrame:
    """Updates stored per-region totals by period batch; returns regional mortality."""
    store = store or fresh_folder(spark, "region_totals_store")
    return incremental.incremental_region_mortality(tables(spark, folder), store, batches_per_commit)


# Batch report run


def report_batch(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    fmt: str = "parquet",
    profile_pattern: str = PROFILE_PATTERN,
    region_pattern: str = REGION_PATTERN,
) -> DataFrame:
    """Writes every listing and report to its own folder; returns the manifest."""
    output = output or fresh_folder(spark, "reports")
    return run_report_batch(spark, folder, output, fmt, profile_pattern, region_pattern)


# Trends and coverage


def hospital_month_over_month(spark: SparkSession, folder: str) -> DataFrame:
    return trends.hospital_month_over_month(tables(spark, folder))


def diagnosis_mix_shift(
    spark: SparkSession, folder: str, from_year: str = "2019", to_year: str = "2023"
) -> DataFrame:
    return trends.diagnosis_mix_shift(tables(spark, folder), from_year, to_year)


def region_age_mix(spark: SparkSession, folder: str) -> DataFrame:
    return trends.region_age_mix(tables(spark, folder))


def reporting_completeness(spark: SparkSession, folder: str) -> DataFrame:
    return trends.reporting_completeness(tables(spark, folder))


def diagnosis_seasonality(spark: SparkSession, folder: str) -> DataFrame:
    return trends.diagnosis_seasonality(tables(spark, folder))


def hospital_outlier_months(spark: SparkSession, folder: str) -> DataFrame:
    return trends.hospital_outlier_months(tables(spark, folder))


def returning_patients_by_region(spark: SparkSession, folder: str) -> DataFrame:
    return trends.returning_patients_by_region(tables(spark, folder))


# Outcomes, patients over time and forecasts


def case_mix_adjusted_mortality(spark: SparkSession, folder: str) -> DataFrame:
    return mortality.case_mix_adjusted_mortality(tables(spark, folder))


def comorbid_diagnosis_pairs(spark: SparkSession, folder: str) -> DataFrame:
    return patients.comorbid_diagnosis_pairs(tables(spark, folder))


def readmission_curves(spark: SparkSession, folder: str) -> DataFrame:
    return patients.readmission_curves(tables(spark, folder))


def forecast_region_admissions(spark: SparkSession, folder: str) -> DataFrame:
    return forecasts.forecast_region_admissions(tables(spark, folder))


def hospital_level_shifts(spark: SparkSession, folder: str) -> DataFrame:
    return networks.hospital_level_shifts(tables(spark, folder))


def hospital_patient_networks(spark: SparkSession, folder: str) -> DataFrame:
    return networks.hospital_patient_networks(tables(spark, folder))


def diagnosis_outbreak_signals(spark: SparkSession, folder: str) -> DataFrame:
    return outbreaks.diagnosis_outbreak_signals(tables(spark, folder))


def predict_patient_admissions(spark: SparkSession, folder: str) -> DataFrame:
    return forecasts.predict_patient_admissions(tables(spark, folder))


def nowcast_region_admissions(spark: SparkSession, folder: str, fmt: str = "parquet") -> DataFrame:
    reports, hospitals = (read_table(spark, table_path(folder, n, fmt), n, fmt) for n in ("ward_reports", "hospitals"))
    return wards.nowcast_region_admissions(reports, hospitals)
