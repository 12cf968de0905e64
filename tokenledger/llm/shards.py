"""Sharding by jump consistent hashing.

A row's shard depends only on its key and the number of shards.  No table of
ranges is kept, and going from n to n + 1 shards moves one row in n + 1, always
into the new shard.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .corpus import materialize, number_rows, read_documents

SHARDS = 8


def jump(keys: np.ndarray, shards: int) -> np.ndarray:
    """The shard, from 0, of each unsigned 64-bit key."""
    state = keys.astype(np.uint64).copy()
    shard, step = np.zeros(len(keys), np.int64), np.zeros(len(keys), np.int64)
    moving = np.arange(len(keys))
    while len(moving):
        shard[moving] = step[moving]
        state[moving] = state[moving] * np.uint64(2862933555777941757) + np.uint64(1)
        draw = ((state[moving] >> np.uint64(33)) + np.uint64(1)).astype(np.float64)
        step[moving] = ((shard[moving] + 1) * (2.0**31 / draw)).astype(np.int64)
        moving = moving[step[moving] < shards]
    return shard


def shard_of(key: Column, shards: int) -> Column:
    """The shard of a key of any type; equal keys, nulls included, share one."""

    @F.pandas_udf("int")
    def run(hashed: pd.Series) -> pd.Series:
        return pd.Series(jump(hashed.to_numpy(np.int64).view(np.uint64), shards).astype(np.int32))

    return run(F.xxhash64(key))


def assign_shards(rows: DataFrame, key: str, shards: int = SHARDS) -> DataFrame:
    """Add ``shard``, ``grown_shard`` (with one shard more) and ``slot``, the row's place in its shard.

    Slots count from 0 without gaps; rows that share a key take neighbouring slots in any order.
    """
    placed = rows.withColumn("shard", shard_of(F.col(key), shards)).withColumn("grown_shard", shard_of(F.col(key), shards + 1))
    return number_rows(materialize(placed), ["shard"], [key], "slot")


def shard_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The shard and slot of every document, with the size and checksum of its text."""
    text = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    docs = read_documents(spark, tables_dir).select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"), F.lit("key").alias("law")
    )
    return assign_shards(docs, "doc_id").select("doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")
