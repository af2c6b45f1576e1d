"""Small helpers shared by the operators of this subpackage."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from caresight.workspace import shared_root


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of ``folder``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def settled(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the shared checkpoint folder.

    Later uses read the stored rows, so a lost executor costs a re-read and not a
    re-run, and rows that depend on task order can't change between uses.
    """
    shared_root(df.sparkSession)  # sets a folder in local mode when none is configured
    return df.checkpoint()


def unused_name(df: DataFrame, stem: str) -> str:
    """A column name that ``df`` doesn't have, so callers' columns never clash."""
    taken = {c.lower() for c in df.columns}
    return stem if stem.lower() not in taken else f"{stem}_{uuid.uuid4().hex[:8]}"


def remainder(key: str, divisor: int) -> Column:
    """crc32 of the key written as text, modulo ``divisor``; a NULL key counts as 'null'."""
    return F.crc32(F.coalesce(F.col(key).cast("string"), F.lit("null"))) % divisor
