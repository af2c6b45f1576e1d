"""Open the six hospital tables from Parquet or CSV files under declared schemas.

Nothing is inferred from the data: every table is read under its schema from
:mod:`caresight.model`. A missing table, a missing column or a value that cannot be
read as its declared type fails the job instead of turning into NULL.
"""

from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ByteType, IntegerType, LongType, ShortType, StructType

from caresight.model import SCHEMAS, WARD_REPORTS, Tables

FORMATS = ("parquet", "csv")

# CSV dialect shared by readers and writers: RFC 4180 quoting, UTF-8, a header
# line, an empty unquoted field for NULL and a quoted empty field for ''.
# Blanks around values are kept: a trailing blank can be part of a key.
CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Reading only: Spark turns every field equal to ``nullValue`` into NULL, and a
# quoted empty field reads as ''. With the default ``nullValue`` of '' both
# empty forms would read as NULL; with a NUL character as the marker, only the
# unquoted empty field does. (A value made of one NUL character alone would
# read back as NULL.)
CSV_READ_OPTIONS = {**CSV_OPTIONS, "nullValue": "\u0000"}


# Fields of these tables are single words or names without line breaks, so Spark may
# split their files among tasks. Descriptions and reports can hold line breaks.
SPLITTABLE = ("clinic_stats", "patients", "periods")


class TableFormatError(ValueError):
    """A table does not carry the declared columns and types."""


def table_path(folder: str, name: str, fmt: str) -> str:
    """Where table ``name`` lives: ``<folder>/<name>.<fmt>`` (a file or a folder)."""
    return os.path.join(folder, f"{name}.{fmt}")


# Stored integer types that widen to a declared 64-bit integer without loss.
_WIDENS_TO_LONG = (ByteType(), ShortType(), IntegerType())


def _check_columns(stored: StructType, path: str, name: str, schema: StructType) -> None:
    stored_types = {f.name: f.dataType for f in stored.fields}
    for f in schema.fields:
        if f.name not in stored_types:
            raise TableFormatError(f"table {name!r} has no column {f.name!r} at {path}")
        widens = f.dataType == LongType() and stored_types[f.name] in _WIDENS_TO_LONG
        if stored_types[f.name] != f.dataType and not widens:
            raise TableFormatError(
                f"table {name!r} column {f.name!r} is {stored_types[f.name].simpleString()},"
                f" declared {f.dataType.simpleString()}"
            )


def read_table(spark: SparkSession, path: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read one table under its declared schema, failing on any mismatch."""
    if fmt not in FORMATS:
        raise ValueError(f"format must be one of {FORMATS}, not {fmt!r}")
    schema = WARD_REPORTS if name == "ward_reports" else SCHEMAS[name]
    if fmt == "parquet":
        # Parquet would fill a requested column that the files lack with NULLs,
        # so the schema stored in the footers is checked against the declared
        # one, and only the declared columns are kept.
        stored = spark.read.parquet(path)
        _check_columns(stored.schema, path, name, schema)
        return stored.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])
    options = {**CSV_READ_OPTIONS, "multiLine": str(name not in SPLITTABLE).lower()}
    header = spark.read.options(**options).csv(path).columns
    if missing := [f.name for f in schema.fields if f.name not in header]:
        raise TableFormatError(f"table {name!r} has no column {missing[0]!r} at {path}")
    # enforceSchema=false makes Spark compare each file's header line with the declared
    # column names; FAILFAST raises on the first value that does not parse.
    return (
        spark.read.schema(schema)
        .options(**options)
        .option("enforceSchema", "false")
        .option("mode", "FAILFAST")
        .csv(path)
    )


def load_tables(spark: SparkSession, folder: str, fmt: str = "parquet", **kwargs) -> Tables:
    """Open the six tables found in ``folder`` as ``<name>.<fmt>``.

    Extra keyword arguments are passed to :class:`Tables` (for instance
    ``broadcast_row_limit``).
    """
    # The six tables are opened concurrently: opening one reads file listings
    # and Parquet footers on the driver, which is latency, not work.
    with ThreadPoolExecutor(max_workers=len(SCHEMAS)) as pool:
        futures = {
            name: pool.submit(read_table, spark, table_path(folder, name, fmt), name, fmt)
            for name in SCHEMAS
        }
        frames = {name: future.result() for name, future in futures.items()}
    return Tables(**frames, **kwargs)
