"""What the text operators share: reading tables, held-out documents, bounded joins, row numbers."""

from __future__ import annotations

import ctypes
import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..sources.storage import materialize
from ..sources.tables import table_path

#: Rows of ids that are sent to every executor; more are joined by a shuffle.
BROADCAST_ROWS = 1_000_000
#: Rows that one task numbers.
ROWS_PER_PART = 4_000
#: Bytes of text that a task turns into Python objects at once.
SLICE_BYTES = 4 << 20


def read_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, "documents"))


def is_held_out(doc_id: str = "doc_id", parts: int = 5, part: int = 0) -> Column:
    """True for the documents that no model may learn from: one ``part`` of so many ``parts``."""
    return F.pmod(F.crc32(F.col(doc_id).cast("string").cast("binary")), F.lit(parts)) == part


def row_slices(batches: Iterator[pa.RecordBatch], rows: int = 512, size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Arrow batches in slices of so many rows and bytes of text at most, so that few texts are Python objects at a time.

    A text that is longer is a slice of its own.
    """
    for batch in batches:
        texts = [c for c in batch.columns if pa.types.is_string(c.type) or pa.types.is_binary(c.type)]
        ends = np.cumsum(sum((pc.binary_length(c).fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64) for c in texts), np.zeros(batch.num_rows, np.int64)))
        start = 0
        while start < batch.num_rows:
            full = int(np.searchsorted(ends, size + (ends[start - 1] if start else 0), "right"))
            stop = min(start + rows, max(full, start + 1))
            yield batch.slice(start, stop - start)
            start = stop


def free_memory() -> None:
    """Hand freed memory back to the system.

    Python workers live on between tasks, and the allocators keep what a task freed: an
    executor would hold the most that each of its workers ever needed.
    """
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # glibc only
    if trim:
        trim(0)


def tidy(run: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A ``mapInArrow`` function that frees its memory when its task ends."""

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from run(batches)
        free_memory()

    return task


def broadcast_if_small(df: DataFrame, limit: int = BROADCAST_ROWS) -> DataFrame:
    """Hint a broadcast only after counting the rows; a larger table is left to Spark's own choice."""
    return F.broadcast(df) if df.limit(limit + 1).count() <= limit else df


def without_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The documents whose doc_id is not in ``ids``; one whose doc_id is null stays."""
    return docs.join(broadcast_if_small(ids.select("doc_id").distinct()), "doc_id", "left_anti").select(*docs.columns)


def number_rows(df: DataFrame, groups: list[str], keys: list[str], name: str) -> DataFrame:
    """Number the rows of each group from 0 without gaps, in column ``name``.

    A large group is split by a hash of ``keys``: each part is numbered by its own
    task and starts where the parts before it end, so no task sorts a whole group.
    ``df`` is read three times and should be stored.  Its columns ``name`` and ``_part``
    are replaced.
    """
    df = df.drop(name, "_part")
    parts = max(1, math.ceil(df.count() / ROWS_PER_PART))
    df = df.withColumn("_part", F.pmod(F.xxhash64(*keys), F.lit(parts)).cast("int"))
    by = [*groups, "_part"]
    earlier = Window.partitionBy(*groups).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = df.groupBy(*by).agg(F.count(F.lit(1)).alias("_rows")).withColumn(name, F.coalesce(F.sum("_rows").over(earlier), F.lit(0)))
    ranks = Window.partitionBy(*by).orderBy(*keys)
    return df.join(starts.drop("_rows"), by).withColumn(name, F.col(name) + F.row_number().over(ranks) - 1).drop("_part")


__all__ = ["broadcast_if_small", "free_memory", "is_held_out", "materialize", "number_rows", "read_documents", "row_slices", "tidy", "without_ids"]
