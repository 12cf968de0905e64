"""Versioned keyed tables that streaming jobs upsert into, one version per micro-batch.

Without a transactional table format, a keyed upsert is written as a new version
folder named after the micro-batch id.  A batch reads the newest committed
version older than itself, merges, and overwrites its own version folder, so a
retried or restarted batch recomputes exactly the same version: no change is
lost or applied twice.  Readers take the newest committed version.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ..functions.columns import usd_sum
from ..sources.storage import path_exists

VERSION_PREFIX = "v="
COMMIT_MARKER = "_SUCCESS"


def _fs(spark: SparkSession, root: str):
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(root)
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), path, jvm


def committed_versions(spark: SparkSession, root: str) -> list[int]:
    """Batch ids of the committed versions under ``root``, ascending."""
    fs, path, jvm = _fs(spark, root)
    if not fs.exists(path):
        return []
    out = []
    for st in fs.listStatus(path):
        name = st.getPath().getName()
        if st.isDirectory() and name.startswith(VERSION_PREFIX):
            if fs.exists(jvm.org.apache.hadoop.fs.Path(st.getPath(), COMMIT_MARKER)):
                out.append(int(name[len(VERSION_PREFIX) :]))
    return sorted(out)


def version_path(root: str, batch_id: int) -> str:
    return f"{root.rstrip('/')}/{VERSION_PREFIX}{batch_id:020d}"


def read_latest(spark: SparkSession, root: str, schema: str, before: int | None = None) -> DataFrame:
    """The newest committed version (older than ``before`` when given), or an empty table."""
    versions = [v for v in committed_versions(spark, root) if before is None or v < before]
    if not versions:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(version_path(root, versions[-1]))


def null_safe_key(left: DataFrame, right: DataFrame, keys: Sequence[str]):
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(right[k])
        cond = c if cond is None else cond & c
    return cond


def replace_rows(current: DataFrame, changed: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Upsert: changed rows replace the current rows with the same key (NULL matches NULL)."""
    kept = current.join(changed.select(*keys), null_safe_key(current, changed, keys), "left_anti")
    return kept.unionByName(changed)


def add_rows(current: DataFrame, delta: DataFrame, keys: Sequence[str], measures: Sequence[str]) -> DataFrame:
    """Additive merge: a key's measures become current + delta; new keys are inserted.

    Floating-point measures (USD amounts) are added as exact decimals.
    """
    both = current.unionByName(delta)
    types = dict((f.name, f.dataType.simpleString()) for f in delta.schema.fields)
    sums = [
        (usd_sum(m) if types[m] in ("double", "float") else F.sum(m)).alias(m) for m in measures
    ]
    return both.groupBy(*keys).agg(*sums)


def versioned_sink(
    root: str, schema: str, merge: Callable[[DataFrame, DataFrame], DataFrame]
) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that merges each non-empty batch into a new version."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            if batch.isEmpty():
                return
            current = read_latest(batch.sparkSession, root, schema, before=batch_id)
            merge(current, batch).write.mode("overwrite").parquet(version_path(root, batch_id))
        finally:
            batch.unpersist()

    return write


#: Folder partition of tables stored by day.
PART = "part_day"
#: Folder partition of a batch in insert-only tables.
BATCH = "part_batch"
KEY = "_key"


def insert_once_sink(root: str, prepare: Callable[[DataFrame], DataFrame]) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that appends each keyed row once, however late it or its copies arrive.

    ``prepare`` turns a micro-batch into rows with a ``_key`` and a ``part_day``.  Copies
    share their day, so a batch is compared only with what earlier batches stored for
    the days it touches; nothing is kept in streaming state.  A retried batch replaces
    its own files.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        new = prepare(batch).dropDuplicates([PART, KEY]).persist()
        try:
            folders = [f"{root}/{PART}={r[0]}" for r in new.select(PART).distinct().collect()]
            stored = [f for f in folders if path_exists(spark, f)]
            rows = new
            if stored:
                old = spark.read.option("basePath", root).parquet(*stored).where(F.col(BATCH) < batch_id)
                rows = new.join(old.select(F.col(PART).cast("string").alias(PART), KEY), [PART, KEY], "left_anti")
            (
                rows.withColumn(BATCH, F.lit(batch_id))
                .write.mode("overwrite")
                .option("partitionOverwriteMode", "dynamic")
                .partitionBy(PART, BATCH)
                .parquet(root)
            )
        finally:
            new.unpersist()

    return write


def read_inserted(spark: SparkSession, root: str, schema: StructType) -> DataFrame:
    """The rows of an insert-only table; none if nothing was ever inserted."""
    if not path_exists(spark, root):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(root).select(*schema.names)


BATCHES = "_batches"


def _day_versions(spark: SparkSession, root: str, before: int | None = None) -> dict[str, int]:
    """Newest committed batch id per day partition under ``root`` (older than ``before`` when given).

    One listing pass over the batch folders; each folder lists only the days its
    batch rewrote.
    """
    fs, path, jvm = _fs(spark, os.path.join(root, BATCHES))
    if not fs.exists(path):
        return {}
    newest: dict[str, int] = {}
    for st in fs.listStatus(path):
        if not st.isDirectory():
            continue
        batch_id = int(st.getPath().getName())
        if before is not None and batch_id >= before:
            continue
        if not fs.exists(jvm.org.apache.hadoop.fs.Path(st.getPath(), COMMIT_MARKER)):
            continue
        for part in fs.listStatus(st.getPath()):
            name = part.getPath().getName()
            if part.isDirectory() and name.startswith(f"{PART}="):
                day = name[len(PART) + 1 :]
                newest[day] = max(newest.get(day, -1), batch_id)
    return newest


def _batch_dir(root: str, batch_id: int) -> str:
    return os.path.join(root, BATCHES, f"{batch_id:020d}")


def read_day_versioned(spark: SparkSession, root: str, schema: str, before: int | None = None, days=None) -> DataFrame:
    """The current table: each day's newest committed version (older than ``before`` when given)."""
    chosen = _day_versions(spark, root, before)
    paths = [
        os.path.join(_batch_dir(root, b), f"{PART}={d}")
        for d, b in sorted(chosen.items())
        if days is None or d in days
    ]
    if not paths:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*paths)


def day_versioned_sink(
    root: str,
    schema: str,
    delta_of: Callable[[DataFrame], DataFrame],
    keys: Sequence[str],
    measures: Sequence[str],
    day_col: str = "day",
) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function for an additive upsert that rewrites only the days a batch touches.

    ``delta_of`` turns a micro-batch into keyed partial sums carrying a ``day``
    string column, which is kept in the files and copied to the folder partition.  The touched days are listed (one row per day), their newest
    versions older than this batch are merged with the delta, and the result is
    written under this batch's own folder, partitioned by day.  A retried batch
    rewrites the same folder from the same inputs.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        delta = delta_of(batch).persist()
        try:
            days = [r[day_col] for r in delta.select(day_col).distinct().collect()]
            if not days:
                return
            current = read_day_versioned(batch.sparkSession, root, schema, before=batch_id, days=days)
            merged = add_rows(current.select(delta.columns), delta, [*keys, day_col], measures)
            (
                merged.withColumn(PART, F.col(day_col))
                .repartition(PART)
                .write.mode("overwrite")
                .partitionBy(PART)
                .parquet(_batch_dir(root, batch_id))
            )
        finally:
            delta.unpersist()

    return write
