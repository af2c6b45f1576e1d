"""Reports kept current while fact rows arrive as files in a landing folder.

Each job reads the landing folder as a Structured Streaming file source under
the fact schema, joins the static dimensions, aggregates with Spark's state
store (no period is ever closed, so late rows update earlier months), and
writes every micro-batch's changed rows to a result table. Progress and state
live in a checkpoint folder, so a stopped job resumes where it left off and
counts every row exactly once.
"""

from caresight.streaming.reports import (
    run_deaths_by_period,
    run_hospital_diagnosis_summary,
    run_monthly_region_admissions,
    run_peak_death_period,
    run_quarantine,
    run_region_totals,
)
from caresight.streaming.ward_feed import run_daily_admission_releases, run_silent_hospital_alerts

__all__ = [
    "run_daily_admission_releases",
    "run_deaths_by_period",
    "run_hospital_diagnosis_summary",
    "run_monthly_region_admissions",
    "run_peak_death_period",
    "run_quarantine",
    "run_region_totals",
    "run_silent_hospital_alerts",
]
