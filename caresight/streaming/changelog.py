"""A result table written as a change log, one folder per micro-batch.

Micro-batch ``n`` writes the rows it changed to ``<table>/batch_id=n`` with
overwrite, so re-running a batch after a failure replaces its folder instead of
adding to it. The current table is, for every key, the row of the latest batch
that changed it. Each micro-batch writes only the keys it touched, never the
whole table.

:func:`compact` bounds the cost of reading: it writes the current rows as a
snapshot under ``<table>/_snapshots/upto=n`` (a hidden folder, invisible to
readers of the log itself), and later reads start from the newest snapshot and
only scan batch folders after it, which partition pruning skips to directly.
Nothing is deleted; old batch folders can be removed by an operator once a
snapshot covers them.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from caresight.operators import top1_per_group

BATCH = "batch_id"


def batch_folder(table: str, batch_id: int) -> str:
    return os.path.join(table, f"{BATCH}={batch_id}")


def write_batch(rows: DataFrame, table: str, batch_id: int) -> None:
    """Writes (or rewrites) the rows micro-batch ``batch_id`` changed."""
    rows.write.mode("overwrite").parquet(batch_folder(table, batch_id))


def read_log(spark: SparkSession, table: str, schema: StructType) -> DataFrame:
    """Every logged row with its ``batch_id``; empty before the first batch."""
    logged = StructType([*schema.fields, StructField(BATCH, LongType(), True)])
    try:
        return spark.read.schema(logged).parquet(table)
    except AnalysisException:
        return spark.createDataFrame([], logged)


def _snapshots(table: str) -> str:
    return os.path.join(table, "_snapshots")


def latest_snapshot(spark: SparkSession, table: str) -> int | None:
    """Batch id covered by the newest complete snapshot, if any."""
    marker = StructType([StructField("upto", LongType(), True)])
    try:
        found = spark.read.schema(marker).parquet(os.path.join(_snapshots(table), "_done"))
    except AnalysisException:
        return None
    row = found.agg(F.max("upto").alias("upto")).first()
    return None if row is None or row.upto is None else int(row.upto)


def current_rows(
    spark: SparkSession,
    table: str,
    schema: StructType,
    keys: Sequence[str],
    up_to_batch: int | None = None,
) -> DataFrame:
    """The latest logged row per key (NULL keys compare equal), without ``batch_id``."""
    log = read_log(spark, table, schema)
    snapshot = latest_snapshot(spark, table)
    if snapshot is not None and (up_to_batch is None or snapshot <= up_to_batch):
        base = spark.read.schema(schema).parquet(
            os.path.join(_snapshots(table), f"upto={snapshot}")
        ).withColumn(BATCH, F.lit(snapshot).cast("long"))
        log = base.unionByName(log.where(F.col(BATCH) > snapshot))
    if up_to_batch is not None:
        log = log.where(F.col(BATCH) <= up_to_batch)
    latest = top1_per_group(log, list(keys), [F.col(BATCH).desc()])
    return latest.select(*schema.fieldNames())


def compact(spark: SparkSession, table: str, schema: StructType, keys: Sequence[str]) -> int | None:
    """Writes the current rows as a snapshot covering every batch logged so far.

    Returns the batch id the snapshot covers (None for an empty log). The
    snapshot is written first and marked complete afterwards, so a stop in
    between leaves the previous snapshot in use; running it again is safe.
    """
    upto = read_log(spark, table, schema).agg(F.max(BATCH).alias("upto")).first().upto
    if upto is None:
        return None
    current = current_rows(spark, table, schema, keys, up_to_batch=upto)
    current.write.mode("overwrite").parquet(os.path.join(_snapshots(table), f"upto={upto}"))
    spark.createDataFrame([(int(upto),)], "upto long").coalesce(1).write.mode("append").parquet(
        os.path.join(_snapshots(table), "_done")
    )
    return int(upto)
