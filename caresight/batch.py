"""Command-line job: run every listing and report over one set of tables.

Each report is written to ``<output>/<report>`` and recorded in
``<output>/manifest`` with its row count once its folder is complete. A rerun
after a stop skips the reports recorded for the same input files and patterns. It
strikes any other report from the manifest before it rewrites the folder from scratch,
so every recorded folder holds exactly its report's rows.

Usage::

    python -m caresight.batch --input /data/tables --output /data/reports \\
        --format parquet --profile-pattern 'hospital de s_o%' \\
        --region-pattern 'centro hospitalar%'
"""

from __future__ import annotations

import argparse
import dataclasses
import json
import os
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from caresight.model import SCHEMAS, Tables
from caresight.plans import cohorts, listings, mortality, rankings, statistics, summaries
from caresight.plans.common import cohort_totals
from caresight.sources import load_tables
from caresight.sources.tables import table_path

MANIFEST = StructType(
    [
        StructField("report", StringType(), True),
        StructField("n_rows", LongType(), True),
        StructField("made_from", StringType(), True),
    ]
)

Builder = Callable[[Tables, str, str], DataFrame]

# The report set, in run order: table listings, home-page counts and the
# analytical reports. Two of them take the hospital-name patterns.
REPORTS: dict[str, Builder] = {
    "list_patients": lambda t, p, r: listings.list_patients(t),
    "list_periods": lambda t, p, r: listings.list_periods(t),
    "list_regions": lambda t, p, r: listings.list_regions(t),
    "list_diagnoses": lambda t, p, r: listings.list_diagnoses(t),
    "list_hospitals": lambda t, p, r: listings.list_hospitals(t),
    "list_clinic_stats": lambda t, p, r: listings.list_clinic_stats(t),
    "table_counts": lambda t, p, r: listings.table_counts(t),
    "hospital_diagnosis_summary": lambda t, p, r: summaries.hospital_diagnosis_summary(t),
    "hospital_diagnosis_variety": lambda t, p, r: summaries.hospital_diagnosis_variety(t),
    "hospital_profile": lambda t, p, r: summaries.hospital_profile(t, p),
    "hospital_region": lambda t, p, r: summaries.hospital_region(t, r),
    "region_totals": lambda t, p, r: summaries.region_totals(t),
    "peak_admissions_by_age": lambda t, p, r: rankings.peak_admissions_by_age(t),
    "unserved_diagnoses": lambda t, p, r: cohorts.unserved_diagnoses(t),
    "outpatient_admission_ratio": lambda t, p, r: cohorts.outpatient_admission_ratio(t),
    "top_patient_per_diagnosis": lambda t, p, r: rankings.top_patient_per_diagnosis(t),
    "zero_admission_diagnoses": lambda t, p, r: cohorts.zero_admission_diagnoses(t),
    "region_mortality": lambda t, p, r: mortality.region_mortality(t),
    "peak_death_period": lambda t, p, r: rankings.peak_death_period(t),
    "hospitals_per_region": lambda t, p, r: listings.hospitals_per_region(t),
    "outpatient_dominant_cohorts": lambda t, p, r: cohorts.outpatient_dominant_cohorts(t),
    "stay_stats_by_age": lambda t, p, r: statistics.stay_stats_by_age(t),
    "diagnosis_age_counts": lambda t, p, r: summaries.diagnosis_age_counts(t),
    "average_stay_by_diagnosis": lambda t, p, r: summaries.average_stay_by_diagnosis(t),
    "deaths_by_period": lambda t, p, r: summaries.deaths_by_period(t),
    "monthly_region_admissions": lambda t, p, r: summaries.monthly_region_admissions(t),
    "modal_age_band": lambda t, p, r: rankings.modal_age_band(t),
}

# Those that start from the same totals per diagnosis, age band and gender.
COHORT_REPORTS = {"peak_admissions_by_age", "outpatient_admission_ratio", "diagnosis_age_counts", "modal_age_band"}


def _recorded(spark: SparkSession, output: str) -> dict[str, str | None]:
    """What each report in the manifest was made from; None if it was struck."""
    try:
        manifest = spark.read.schema(MANIFEST).parquet(os.path.join(output, "manifest"))
    except AnalysisException:
        return {}
    return {row.report: row.made_from for row in manifest.collect()}


def _files_seen(spark: SparkSession, input_folder: str, fmt: str) -> str:
    """A digest of the names, sizes and times of the tables' files; their content isn't read."""
    paths = [table_path(input_folder, name, fmt) for name in SCHEMAS]
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(paths)
    seen = files.select(F.xxhash64("path", "length", "modificationTime").alias("seen"))
    return str(tuple(seen.agg(F.count("*"), F.bit_xor("seen")).first()))


def _made_from(name: str, input_folder: str, fmt: str, patterns: tuple[str, str], files: str) -> str:
    """What a report's rows depend on: the tables' files and, for two reports, a pattern."""
    used = {"hospital_profile": patterns[0], "hospital_region": patterns[1]}
    return json.dumps([input_folder, fmt, used.get(name), files])


def _note(spark: SparkSession, output: str, name: str, n_rows: int | None, made_from: str | None) -> None:
    spark.createDataFrame([(n_rows, made_from)], "n_rows long, made_from string").coalesce(1).write.mode("overwrite").parquet(
        os.path.join(output, "manifest", f"report={name}")
    )


def _run_one(
    spark: SparkSession, t: Tables, output: str, name: str, patterns: tuple[str, str], made_from: str, again: bool = False
) -> None:
    report = REPORTS[name](t, *patterns)
    folder = os.path.join(output, name)
    if again:  # a stop from here on must not leave an entry for other rows
        _note(spark, output, name, None, None)
    report.write.mode("overwrite").parquet(folder)
    _note(spark, output, name, spark.read.parquet(folder).count(), made_from)


def run_report_batch(
    spark: SparkSession,
    input_folder: str,
    output: str,
    fmt: str = "parquet",
    profile_pattern: str = "%",
    region_pattern: str = "%",
    parallel_reports: int = 8,
) -> DataFrame:
    """Writes every report not yet recorded and returns the manifest (report, n_rows).

    Up to ``parallel_reports`` reports run as concurrent Spark jobs, which keeps
    the cluster busy while small reports finish.
    """
    t = load_tables(spark, input_folder, fmt)
    t.is_small("regions")  # settle the broadcast checks once, before the threads
    patterns = (profile_pattern, region_pattern)
    files = _files_seen(spark, input_folder, fmt)
    sources = {name: _made_from(name, input_folder, fmt, patterns, files) for name in REPORTS}
    recorded = _recorded(spark, output)
    pending = [name for name in REPORTS if recorded.get(name) != sources[name]]
    cohorts = cohort_totals(t).persist()
    if COHORT_REPORTS.intersection(pending):
        cohorts.count()  # once, before several reports ask for it at the same time
    shared = dataclasses.replace(t, cohorts=cohorts)
    try:
        with ThreadPoolExecutor(max_workers=max(1, parallel_reports)) as pool:
            runs = [
                pool.submit(_run_one, spark, shared, output, name, patterns, sources[name], name in recorded)
                for name in pending
            ]
            for done in runs:
                done.result()
    finally:
        cohorts.unpersist()
    return spark.read.schema(MANIFEST).parquet(os.path.join(output, "manifest")).select(
        "report", "n_rows"
    )


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(description=__doc__.split("\n\n")[0])
    parser.add_argument("--input", required=True, help="folder holding <table>.<format>")
    parser.add_argument("--output", required=True, help="folder receiving one folder per report")
    parser.add_argument("--format", default="parquet", choices=("parquet", "csv"))
    parser.add_argument("--profile-pattern", required=True, help="LIKE pattern of hospital_profile")
    parser.add_argument("--region-pattern", required=True, help="LIKE pattern of hospital_region")
    parser.add_argument("--parallel-reports", type=int, default=8)
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName("caresight-report-batch").getOrCreate()
    manifest = run_report_batch(
        spark,
        args.input,
        args.output,
        args.format,
        args.profile_pattern,
        args.region_pattern,
        args.parallel_reports,
    )
    for row in manifest.orderBy("report").collect():
        print(f"{row.report}\t{row.n_rows}")
    return 0


if __name__ == "__main__":
    raise SystemExit(main())
