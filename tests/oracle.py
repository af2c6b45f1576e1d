"""Comparing a report with its reference SQL run by DuckDB over the same files."""

from __future__ import annotations

import math
import os
from pathlib import Path

import duckdb

import caresight

TABLES = ("regions", "hospitals", "diagnoses", "periods", "patients", "clinic_stats", "ward_reports")
PACKAGE = Path(caresight.__file__).parent


def reference_sql(name: str) -> str:
    for folder in ("plans", "streaming"):
        path = PACKAGE / folder / f"{name}.sql"
        if path.exists():
            return path.read_text()
    raise KeyError(name)


def has_reference_sql(name: str) -> bool:
    try:
        reference_sql(name)
    except KeyError:
        return False
    return True


def duckdb_rows(folder: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return [tuple(r) for r in con.execute(sql).fetchall()]


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return round(v, 6)
    return v


def _key(row):
    return tuple((v is None, "" if v is None else str(v)) for v in row)


def normalise(rows) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_key)


def spark_rows(df) -> list[tuple]:
    return [tuple(r) for r in df.collect()]


def assert_same_rows(actual: list[tuple], expected: list[tuple], name: str = "") -> None:
    a, e = normalise(actual), normalise(expected)
    assert len(a) == len(e), f"{name}: {len(a)} rows, expected {len(e)}"
    for i, (x, y) in enumerate(zip(a, e)):
        if x != y:
            ok = len(x) == len(y) and all(
                (isinstance(p, float) and isinstance(q, float) and math.isclose(p, q, rel_tol=1e-9, abs_tol=1e-6))
                or p == q
                for p, q in zip(x, y)
            )
            assert ok, f"{name}: row {i} differs: {x} != {y}"
