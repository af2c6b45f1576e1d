"""Shared fixtures: one local Spark session and the test table folders.

The folder holding sf0.001, sf0.01 and sf0.1 comes from TEST_DATA_DIR.
"""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import SparkSession


def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    builder = (
        SparkSession.builder.master("local[*]")
        .appName("caresight-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
    )
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getConf().get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="caresight-tests-"))
    yield session


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_dir(), "sf0.001")


@pytest.fixture(scope="session")
def sf01() -> str:
    return os.path.join(data_dir(), "sf0.01")


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="caresight-run-")


# Edge fixture: a tiny made-up hospital data set with ties, NULLs, orphans, an
# accented name, a zero divisor and a diagnosis description shared by two ids.
EDGE_REGIONS = [("Norte",), ("Sul",), ("Centro",), ("Ilhas",)]
EDGE_HOSPITALS = [
    ("Hospital A", "Norte"),
    ("Hospital B", "Norte"),
    ("Hospital Évora", "Sul"),
    ("Hospital D", "Centro"),
    ("Hospital E", "Sul"),
]
EDGE_DIAGNOSES = [(1, "A01", "Gripe"), (2, "B02", "Fratura"), (3, "A02", "Gripe"), (4, "C03", "Asma")]
EDGE_PATIENTS = [(1, "0-17", "F"), (2, "0-17", "M"), (3, "18-64", "F"), (4, "65+", "M")]
EDGE_PERIODS = [("2023-01",), ("2023-02",), ("2023-03",)]
EDGE_FACTS = [
    ("2023-01", 1, 1, "Hospital A", 10, 20, 1, 1),
    ("2023-02", 2, 1, "Hospital A", 10, 35, 0, 1),
    ("2023-01", 3, 3, "Hospital A", 2, 7, 3, 0),
    ("2023-02", 3, 2, "Hospital A", 0, 0, 5, 0),
    ("2023-01", 4, 2, "Hospital B", 4, 30, None, 2),
    ("2023-02", 4, 2, "Hospital B", 3, None, 1, 0),
    ("2023-01", 1, 1, "Hospital Évora", 5, 9, 2, 3),
    ("2023-02", 2, 2, "Hospital D", 0, 0, 4, 0),
    ("2023-01", 4, 1, "Unknown", 1, 2, 0, 0),
]


def make_tables(spark, facts=EDGE_FACTS, **overrides):
    from caresight.model import SCHEMAS, Tables

    rows = {
        "regions": EDGE_REGIONS,
        "hospitals": EDGE_HOSPITALS,
        "diagnoses": EDGE_DIAGNOSES,
        "periods": EDGE_PERIODS,
        "patients": EDGE_PATIENTS,
        "clinic_stats": facts,
    }
    rows.update(overrides)
    return Tables(**{n: spark.createDataFrame(r, SCHEMAS[n]) for n, r in rows.items()})


@pytest.fixture(scope="session")
def edge(spark):
    return make_tables(spark)
