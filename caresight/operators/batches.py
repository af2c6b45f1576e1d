"""Stored tables that fact batches are loaded or merged into, safely re-runnable.

A batch is the set of fact rows sharing one value of a batch column (a NULL
value is a batch of its own). Three kinds of stored table are kept:

* a **partitioned load**: each batch is one partition of a Parquet table,
  written with dynamic partition overwrite, so every load replaces the batches it
  brings instead of adding them again;
* a **restated summary**: totals whose batches can be sent again in a corrected form.
  The deltas of every batch are kept, so that keys whose figures were taken back can be
  summed afresh; all others keep their stored totals;
* a **merged summary**: per-key totals that batch deltas are merged into. Each
  commit writes a new version of the summary and then records the batches it
  applied; a batch already recorded is skipped, so a replay changes nothing.

Both record applied batches in a small manifest beside the data and work from
the manifest on restart: a stop between writing data and recording it leads to
the same batches being written again, which replaces rather than doubles them.
The batch keys are the only values brought to the driver; they number one per
batch (for example one per month), never one per row.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StringType, StructField, StructType

MANIFEST = StructType(
    [
        StructField("batch", StringType(), True),
        StructField("batch_is_null", BooleanType(), True),
        StructField("load", StringType(), True),
        StructField("version", LongType(), True),
    ]
)

# Folder column of a partitioned load: 'null' for the NULL batch, else 'v' and the value,
# which keeps NULL and empty text apart.
PARTITION = "batch"

BatchKey = tuple[str | None, bool]


def _partition_name(key: BatchKey) -> str:
    return "null" if key[1] else f"v{key[0]}"


def _read_or_none(spark: SparkSession, path: str, schema: StructType) -> DataFrame | None:
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException:
        return None


def applied_batches(spark: SparkSession, store: str, load: str | None = None) -> dict[BatchKey, int]:
    """Batch keys recorded in ``store``'s manifest, with the version that last applied them;
    only those of one load, if it is named."""
    manifest = _read_or_none(spark, os.path.join(store, "applied"), MANIFEST)
    if manifest is None:
        return {}
    rows = manifest.where(F.col("load") == load) if load else manifest
    return {(r.batch, bool(r.batch_is_null)): r.version for r in rows.orderBy("version").collect()}


def batch_keys(df: DataFrame, column: str) -> list[BatchKey]:
    """Distinct batch keys of ``df``, ascending, with the NULL batch last."""
    keys = (
        df.select(F.col(column).cast("string").alias("batch"))
        .distinct()
        .select("batch", F.col("batch").isNull().alias("is_null"))
        .collect()
    )
    found = [(r.batch, bool(r.is_null)) for r in keys]
    return sorted(found, key=lambda k: (k[1], k[0] or ""))


def in_batches(column: str, keys: Sequence[BatchKey]) -> Column:
    """Predicate selecting the rows of the given batches."""
    values = [k[0] for k in keys if not k[1]]
    cond = F.col(column).cast("string").isin(values) if values else F.lit(False)
    if any(k[1] for k in keys):
        cond = cond | F.col(column).isNull()
    return cond


def _record(
    spark: SparkSession, store: str, keys: Sequence[BatchKey], version: int, load: str | None = None
) -> None:
    # The version is the partition folder's value, so one commit is one folder.
    entries = StructType(MANIFEST.fields[:3])
    (
        spark.createDataFrame([(k[0], k[1], load) for k in keys], entries)
        .coalesce(1)
        .write.mode("overwrite")
        .parquet(os.path.join(store, "applied", f"version={version}"))
    )


def _chunks(keys: list[BatchKey], size: int | None) -> list[list[BatchKey]]:
    if not keys:
        return []
    step = size or len(keys)
    return [keys[i : i + step] for i in range(0, len(keys), step)]


def load_partitioned(
    rows: DataFrame,
    store: str,
    column: str,
    schema: StructType,
    batches_per_commit: int | None = None,
    load: str | None = None,
) -> DataFrame:
    """Loads every batch of ``rows`` into ``<store>/data``, replacing its earlier copy.

    Batches are written in ascending order, ``batches_per_commit`` at a time (all at
    once by default, in one distributed write). A load that is given a name can be
    resumed: under the same name, batches that it has already recorded are skipped.
    Rows are brought together by batch before the write, so a batch takes few files.
    Returns the stored table under ``schema``.
    """
    spark = rows.sparkSession
    data = os.path.join(store, "data")
    done = applied_batches(spark, store, load) if load else {}
    pending = [k for k in batch_keys(rows, column) if k not in done]
    version = max(applied_batches(spark, store).values(), default=0)
    value = F.col(column).cast("string")
    keyed = rows.withColumn(PARTITION, F.when(value.isNull(), "null").otherwise(F.concat(F.lit("v"), value)))
    for chunk in _chunks(pending, batches_per_commit):
        version += 1
        (
            keyed.where(in_batches(column, chunk))
            .hint("rebalance", PARTITION)
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(PARTITION)
            .parquet(data)
        )
        _record(spark, store, chunk, version, load)
    stored = _read_or_none(spark, data, schema)
    if stored is None:
        return spark.createDataFrame([], schema)
    return stored.select(*schema.fieldNames())


def restate_deltas(
    deltas: DataFrame,
    store: str,
    batch_column: str,
    keys: Sequence[str],
    merges: dict[str, str],
    source: DataFrame,
) -> DataFrame:
    """Replaces the batches found in ``source`` in the summary stored in ``store``.

    ``deltas``, ``keys`` and ``merges`` are those of :func:`merge_deltas`. A batch counts as
    sent when ``source`` has rows of it, even if none of them reaches the deltas. Totals and
    maxima may fall, and keys without any rows left disappear. Only keys that a replaced
    batch had, or has now, are computed again, from the deltas kept of all batches.

    Everything is written to new folders, and the manifest entry that makes them count
    comes last. So a stop leaves the earlier summary in place, and sending a batch again
    changes nothing. Returns the current summary.
    """
    spark = deltas.sparkSession
    combine: dict[str, Callable[[str], Column]] = {"sum": F.sum, "max": F.max}
    columns = [*keys, *merges]
    schema = StructType([deltas.schema[c] for c in columns])
    kept = StructType([StructField(PARTITION, StringType()), *schema.fields])
    applied = applied_batches(spark, store)
    before = max(applied.values(), default=0)
    sent, version = batch_keys(source, batch_column), before + 1

    def current(batches: dict[BatchKey, int]) -> DataFrame:
        """The deltas of ``batches``, each as of the version that last applied it."""
        found = spark.createDataFrame([], kept)
        for v in sorted(set(batches.values())):
            names = [_partition_name(k) for k, of in batches.items() if of == v]
            stored = _read_or_none(spark, os.path.join(store, "deltas", f"version={v}"), kept)
            if stored is not None:
                found = found.unionByName(stored.where(F.col(PARTITION).isin(names)))
        return found.select(*columns)

    def summary(v: int) -> DataFrame:
        if v == 0:
            return spark.createDataFrame([], schema)
        return spark.read.schema(schema).parquet(os.path.join(store, "summary", f"version={v}"))

    if not sent:
        return summary(before)
    value = F.col(batch_column).cast("string")
    named = F.when(value.isNull(), "null").otherwise(F.concat(F.lit("v"), value))
    deltas.select(named.alias(PARTITION), *columns).hint("rebalance", PARTITION).write.mode("overwrite").partitionBy(
        PARTITION
    ).parquet(os.path.join(store, "deltas", f"version={version}"))
    now = applied | {k: version for k in sent}
    replaced = current({k: v for k, v in applied.items() if k in set(sent)})
    touched = replaced.unionByName(current({k: version for k in sent})).select(*keys).distinct().alias("touched")

    def same(rows: DataFrame, how: str) -> DataFrame:
        match = [F.col(f"rows.{k}").eqNullSafe(F.col(f"touched.{k}")) for k in keys]
        return rows.alias("rows").join(touched, match, how)

    afresh = same(current(now), "left_semi").groupBy(*keys).agg(*[combine[how](c).alias(c) for c, how in merges.items()])
    restated = same(summary(before), "left_anti").select(*columns).unionByName(afresh)
    restated.write.mode("overwrite").parquet(os.path.join(store, "summary", f"version={version}"))
    _record(spark, store, sent, version)
    return summary(version)


def merge_deltas(
    deltas: DataFrame,
    store: str,
    batch_column: str,
    keys: Sequence[str],
    merges: dict[str, str],
    batches_per_commit: int | None = None,
    source: DataFrame | None = None,
) -> DataFrame:
    """Merges per-batch deltas into the summary stored in ``store``.

    ``deltas`` holds ``batch_column``, the ``keys`` and one column per entry
    of ``merges``, whose value is ``"sum"`` (NULL counts as nothing, the
    total stays NULL while every input is NULL) or ``"max"``. Batches already
    recorded are skipped. The batch keys are read from ``source`` (the rows the
    deltas come from) when given, which avoids computing the deltas twice; a
    batch whose rows all drop out of the deltas is then recorded with no rows.
    Returns the current summary.
    """
    spark = deltas.sparkSession
    combine: dict[str, Callable[[str], Column]] = {"sum": F.sum, "max": F.max}
    columns = [*keys, *merges]
    schema = StructType([f for f in deltas.schema.fields if f.name in columns])
    schema = StructType([schema[c] for c in columns])

    done = applied_batches(spark, store)
    version = max(done.values(), default=0)
    keyed = source if source is not None else deltas
    pending = [k for k in batch_keys(keyed, batch_column) if k not in done]

    def current(v: int) -> DataFrame:
        if v == 0:
            return spark.createDataFrame([], schema)
        return spark.read.schema(schema).parquet(os.path.join(store, "summary", f"version={v}"))

    for chunk in _chunks(pending, batches_per_commit):
        batch_rows = deltas.where(in_batches(batch_column, chunk)).select(*columns)
        merged = (
            current(version)
            .unionByName(batch_rows)
            .groupBy(*keys)
            .agg(*[combine[how](c).alias(c) for c, how in merges.items()])
        )
        merged.write.mode("overwrite").parquet(
            os.path.join(store, "summary", f"version={version + 1}")
        )
        version += 1
        _record(spark, store, chunk, version)
    return current(version)
