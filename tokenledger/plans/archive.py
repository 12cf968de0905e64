"""Raw events archived in one folder per UTC event date."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def event_date_of(event_ts: str = "event_ts"):
    """UTC date of an epoch-millisecond column: ``event_ts div 86,400,000``."""
    return F.date_from_unix_date(F.expr(f"`{event_ts}` div 86400000").cast("int"))


def archive_by_day(raw: DataFrame, path: str) -> DataFrame:
    """Write raw events partitioned by event date, replacing any earlier archive at ``path``.

    Rows are sorted by date within each task instead of shuffled, so each task
    writes one file per date it holds and no single task receives a whole busy
    day.  Untimed rows go to the NULL partition.  Returns rows per partition, read
    back from the archive.
    """
    dated = raw.withColumn("event_date", event_date_of())
    dated.sortWithinPartitions("event_date").write.mode("overwrite").partitionBy("event_date").parquet(path)
    schema = T.StructType(raw.schema.fields + [T.StructField("event_date", T.DateType())])
    stored = raw.sparkSession.read.schema(schema).parquet(path)
    return stored.groupBy("event_date").agg(F.count(F.lit(1)).alias("row_count"))
