"""Caller-supplied Spark SQL over the six tables, with positional bound arguments."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from caresight.model import SCHEMAS, Tables


def register_views(t: Tables) -> None:
    """Registers each table as a temporary view under its own name."""
    for name in SCHEMAS:
        t.table(name).createOrReplaceTempView(name)


def run_sql(t: Tables, sql: str, args: Sequence[object] | None = None) -> DataFrame:
    """Runs ``sql`` with ``?`` markers bound, in order, to ``args``.

    Values are bound as literals by Spark's parser, never pasted into the text,
    so a value cannot change the statement.
    """
    register_views(t)
    spark = t.spark
    if args:
        return spark.sql(sql, args=list(args))
    return spark.sql(sql)
