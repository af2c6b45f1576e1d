"""Deliver a report to a folder so that it reads back unchanged.

Writing is distributed: every task writes its own part files, so no result is
gathered in one process. Writing to an existing folder replaces its contents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from caresight.sources.tables import CSV_OPTIONS, CSV_READ_OPTIONS, FORMATS


def write_report(df: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Write ``df`` to ``path`` as Parquet or as CSV with a header line.

    In CSV a NULL is an empty unquoted field and empty text is a quoted empty
    field, so the two stay distinguishable. A report of one column marks NULL with a
    NUL character instead, since readers skip empty lines.
    """
    if fmt not in FORMATS:
        raise ValueError(f"format must be one of {FORMATS}, not {fmt!r}")
    writer = df.write.mode("overwrite")
    if fmt == "parquet":
        writer.parquet(path)
    else:
        null = CSV_READ_OPTIONS["nullValue"] if len(df.columns) == 1 else ""
        writer.options(**CSV_OPTIONS).option("quoteAll", "false").option("nullValue", null).csv(path)


def read_report(spark: SparkSession, path: str, schema: StructType, fmt: str = "parquet") -> DataFrame:
    """Read a folder written by :func:`write_report` under the report's schema."""
    if fmt == "parquet":
        return spark.read.schema(schema).parquet(path)
    return (
        spark.read.schema(schema)
        .options(**CSV_READ_OPTIONS, multiLine="true")
        .option("enforceSchema", "false")
        .option("mode", "FAILFAST")
        .csv(path)
    )
