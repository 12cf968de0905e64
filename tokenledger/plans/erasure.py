"""Erasure of users from the event archive, on request.

Only day partitions that hold rows of a listed user are rewritten.  All that stays in
them is first stored apart, and only then put in place of the old files.  A run that
stops in between loses nothing: run again with the same work folder, it goes on from
the stored rows.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.columns import normalize_dimension
from ..schemas import RAW_EVENTS_SCHEMA
from ..sources.storage import path_exists

PARTITION = "event_date"
ARCHIVE_SCHEMA = T.StructType([*RAW_EVENTS_SCHEMA.fields, T.StructField(PARTITION, T.DateType())])
#: Folder name of the partition whose rows have no event time.
UNTIMED = "__HIVE_DEFAULT_PARTITION__"


def _stored(spark: SparkSession, path: str, rows: DataFrame, *partition: str) -> DataFrame:
    """``rows`` written to ``path``, unless an earlier run has finished that."""
    if not path_exists(spark, os.path.join(path, "_SUCCESS")):
        rows.write.mode("overwrite").partitionBy(*partition).parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def put_in_place(kept: DataFrame, touched: DataFrame, archive: str) -> None:
    """Replace the ``touched`` partitions of the archive by the ``kept`` rows; may be repeated."""
    spark = kept.sparkSession
    writer = kept.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy(PARTITION).parquet(archive)
    none = spark.createDataFrame([], RAW_EVENTS_SCHEMA)
    for day in touched.where("kept_rows = 0").select(PARTITION).collect():  # a partition without rows is not written above
        none.write.mode("overwrite").parquet(os.path.join(archive, f"{PARTITION}={day[0] or UNTIMED}"))


def erase_users(spark: SparkSession, archive: str, users: Sequence[str], work_dir: str) -> DataFrame:
    """Remove all rows of ``users`` from the archive; one row per partition that lost any.

    A row is a listed user's if its user_id equals the listed value after trimming and
    lower-casing.  Rows without a user stay.  Returns event_date (NULL for untimed rows),
    erased_rows and kept_rows.  ``work_dir`` belongs to this one request.
    """
    rows = spark.read.schema(ARCHIVE_SCHEMA).parquet(archive)
    listed = F.coalesce(normalize_dimension("user_id").isin(*users), F.lit(False))
    counts = rows.groupBy(PARTITION).agg(F.count_if(listed).alias("erased_rows"), F.count_if(~listed).alias("kept_rows")).where("erased_rows > 0")
    touched = _stored(spark, os.path.join(work_dir, "touched"), counts)
    days = [r[0] for r in touched.select(PARTITION).collect()]
    if days:
        in_touched = F.col(PARTITION).isin([d for d in days if d is not None])
        if None in days:
            in_touched = F.col(PARTITION).isNull() | in_touched
        kept = _stored(spark, os.path.join(work_dir, "kept"), rows.where(in_touched & ~listed), PARTITION)
        put_in_place(kept, touched, archive)
    return touched
