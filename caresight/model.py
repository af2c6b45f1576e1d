"""Schemas of the six hospital tables and the bundle that carries them.

The fact table ``clinic_stats`` refers to ``patients`` by id, to ``diagnoses`` by
id and to ``hospitals`` by the hospital's exact name; ``hospitals`` refers to
``regions`` by name. No key is enforced by the storage, so reports treat every
join as a filter and never assume that a fact key is listed.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampNTZType


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


REGIONS = _schema(("region", StringType()))
HOSPITALS = _schema(("hospital", StringType()), ("region", StringType()))
DIAGNOSES = _schema(
    ("diagnosis_id", LongType()), ("code", StringType()), ("diagnosis", StringType())
)
PERIODS = _schema(("period", StringType()))
PATIENTS = _schema(
    ("patient_id", LongType()), ("age_band", StringType()), ("gender", StringType())
)
CLINIC_STATS = _schema(
    ("period", StringType()),
    ("patient_id", LongType()),
    ("diagnosis_id", LongType()),
    ("hospital", StringType()),
    ("admissions", LongType()),
    ("stay_days", LongType()),
    ("outpatient", LongType()),
    ("deaths", LongType()),
)

# Preliminary daily counts of single wards; ``received_at`` is in UTC. This feed stands
# apart from the six tables and is opened only by the jobs that need it.
WARD_REPORTS = _schema(
    ("report_id", LongType()),
    ("ward_id", LongType()),
    ("hospital", StringType()),
    ("day", StringType()),
    ("admissions", LongType()),
    ("received_at", TimestampNTZType()),
)

SCHEMAS: dict[str, StructType] = {
    "regions": REGIONS,
    "hospitals": HOSPITALS,
    "diagnoses": DIAGNOSES,
    "periods": PERIODS,
    "patients": PATIENTS,
    "clinic_stats": CLINIC_STATS,
}

# Key column of each dimension table.
DIMENSION_KEYS: dict[str, str] = {
    "regions": "region",
    "hospitals": "hospital",
    "diagnoses": "diagnosis_id",
    "periods": "period",
    "patients": "patient_id",
}

FACT_COLUMNS: list[str] = CLINIC_STATS.fieldNames()
MEASURES: list[str] = ["admissions", "stay_days", "outpatient", "deaths"]

# A dimension is broadcast to the tasks that scan the fact table only when a
# bounded count proves it has at most this many rows. Reports project at most
# three short columns of a dimension, so the broadcast stays in the tens of MB.
BROADCAST_ROW_LIMIT = 250_000


@dataclass(frozen=True)
class Tables:
    """The six hospital tables, already read under their declared schemas."""

    regions: DataFrame
    hospitals: DataFrame
    diagnoses: DataFrame
    periods: DataFrame
    patients: DataFrame
    clinic_stats: DataFrame
    broadcast_row_limit: int = BROADCAST_ROW_LIMIT
    # Totals that several reports start from, if they were computed beforehand.
    cohorts: DataFrame | None = None
    _small: dict = field(default_factory=dict, compare=False, repr=False)

    def table(self, name: str) -> DataFrame:
        return getattr(self, name)

    def is_small(self, name: str) -> bool:
        """Whether dimension ``name`` has at most ``broadcast_row_limit`` rows.

        The first call checks all five dimensions with bounded jobs (each stops
        reading after limit + 1 rows), submitted together so they overlap. The
        answers are remembered for the lifetime of the bundle.
        """
        if name not in self._small:
            limit = self.broadcast_row_limit
            unknown = [dim for dim in DIMENSION_KEYS if dim not in self._small]

            def bounded_count(dim: str) -> int:
                # collect() over a limit takes rows incrementally, scanning more
                # partitions only while fewer than limit + 1 rows were found, so
                # a huge table costs about limit + 1 rows of one-byte values.
                # (count() over a limit would cut every partition separately
                # and read up to limit + 1 rows from each of them.)
                return len(self.table(dim).select(F.lit(True)).limit(limit + 1).collect())

            with ThreadPoolExecutor(max_workers=len(unknown)) as pool:
                counts = dict(zip(unknown, pool.map(bounded_count, unknown)))
            for dim, n in counts.items():
                self._small[dim] = n <= limit
        return self._small[name]

    def lookup(self, name: str, *columns: str) -> DataFrame:
        """Columns of a dimension, hinted for broadcast when proven small.

        A dimension that fails the size check is left to Spark's planner, which
        shuffles both sides (and lets adaptive execution split skewed keys).
        """
        dim = self.table(name).select(*columns)
        return F.broadcast(dim) if self.is_small(name) else dim

    @property
    def spark(self):
        return self.clinic_stats.sparkSession
