"""Minute windows that are published once and corrected when late events arrive.

Each micro-batch is summed up by minute, team and model.  Sums of windows that are still
open wait in a table; those of windows already published are stored as corrections.
Windows that the latest event closes are then published from all sums that wait for
them.  Every micro-batch writes its own folders and starts from the closing time that the
one before it noted down, so a repeated micro-batch writes the same again.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..functions.columns import epoch_seconds_to_hour, usd_sum
from ..sources.storage import read_text, write_text
from .ingest import TRIGGER_INTERVAL, with_trigger
from .windows import WINDOW_COLUMNS, flag_high_cost

KEY = ("window_start", "window_end", "team", "model")
SUM_SCHEMA = (
    "window_start timestamp, window_end timestamp, team string, model string, calls bigint, cost_usd double, "
    "latency_ms double, timed_calls bigint, input_tokens bigint, output_tokens bigint"
)
SUM_COLUMNS = tuple(c.split()[0] for c in SUM_SCHEMA.split(", "))
BATCH, HOUR = "part_batch", "part_hour"
LATENESS = timedelta(minutes=2)
SIZE_SECONDS = 60


def _sums(events: DataFrame) -> DataFrame:
    seconds = F.unix_seconds("event_at")
    start = seconds - F.pmod(seconds, F.lit(SIZE_SECONDS))
    timed = events.where("event_at is not null").withColumns({"window_start": F.timestamp_seconds(start), "window_end": F.timestamp_seconds(start + SIZE_SECONDS)})
    return timed.groupBy(*KEY).agg(
        F.count(F.lit(1)).alias("calls"),
        usd_sum("cost_usd").alias("cost_usd"),
        F.sum("latency_ms").alias("latency_ms"),
        F.count("latency_ms").alias("timed_calls"),
        F.sum("input_tokens").alias("input_tokens"),
        F.sum("output_tokens").alias("output_tokens"),
        F.max("event_at").alias("last_event"),
    )


def _add_up(sums: DataFrame) -> DataFrame:
    measures = ("calls", "latency_ms", "timed_calls", "input_tokens", "output_tokens")
    total = sums.groupBy(*KEY).agg(usd_sum("cost_usd").alias("cost_usd"), *(F.sum(c).alias(c) for c in measures))
    return total.select(*SUM_COLUMNS)


def _read(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(f"{SUM_SCHEMA}, {HOUR} timestamp, {BATCH} bigint").parquet(path)


def correcting_sink(root: str, lateness: timedelta = LATENESS) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that keeps the tables ``waiting``, ``published`` and ``corrections`` under ``root``."""
    wait = int(lateness.total_seconds())

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        own = lambda table: os.path.join(root, table, f"{BATCH}={batch_id}")
        closed = int(read_text(spark, os.path.join(root, "_closed", str(batch_id - 1))) or -(2**62))
        sums = _sums(batch).persist()
        try:
            latest = sums.agg(F.max(F.unix_seconds("last_event"))).first()[0]
            now_closed = closed if latest is None else max(closed, latest - wait)
            end = F.unix_seconds("window_end")
            sums.where(end <= closed).select(*SUM_COLUMNS).write.mode("overwrite").parquet(own("corrections"))
            hour = epoch_seconds_to_hour(end)
            sums.where(end > closed).select(*SUM_COLUMNS, hour.alias(HOUR)).repartition(HOUR).write.mode("overwrite").partitionBy(HOUR).parquet(own("waiting"))
        finally:
            sums.unpersist()
        waiting = _read(spark, os.path.join(root, "waiting")).where((F.col(BATCH) <= batch_id) & (end > closed) & (end <= now_closed))
        in_hours = (F.unix_seconds(HOUR) > closed - 3600) & (F.unix_seconds(HOUR) <= now_closed)  # reads these folders only
        _add_up(waiting.where(in_hours)).write.mode("overwrite").parquet(own("published"))
        write_text(spark, os.path.join(root, "_closed", str(batch_id)), str(now_closed))

    return write


def start_corrected_windows(decoded: DataFrame, root: str, checkpoint: str, trigger: str | None = TRIGGER_INTERVAL, lateness: timedelta = LATENESS) -> StreamingQuery:
    """Publish minute windows ``lateness`` after their end, and store what comes later as corrections."""
    writer = decoded.writeStream.foreachBatch(correcting_sink(root, lateness)).option("checkpointLocation", checkpoint)
    return with_trigger(writer, trigger).start()


def read_corrected(spark: SparkSession, root: str) -> DataFrame:
    """The published windows with all corrections applied."""
    parts = [spark.read.schema(SUM_SCHEMA).parquet(os.path.join(root, table)).select(*SUM_COLUMNS) for table in ("published", "corrections")]
    total = _add_up(parts[0].union(parts[1]))
    names = {"calls": "call_count", "cost_usd": "total_cost_usd"}
    windows = total.withColumnsRenamed(names).withColumn("avg_latency_ms", F.try_divide("latency_ms", "timed_calls"))
    return flag_high_cost(windows).select(*WINDOW_COLUMNS)
