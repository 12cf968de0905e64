"""Keep a stored daily cost mart current by merging increments of new raw rows.

Increments are ranges of the raw table's ascending ``id``.  The rows of an increment
are read once and summed up per hour, team, model, vendor, user and feature; these
totals are stored.  The mart's distinct counts don't add up, but all its columns follow
from the totals, so the days an increment touches are rebuilt from theirs and
overwritten.  The last merged id is recorded after the data is written.  An
increment's totals lie in a folder named after the id it starts from, so a rerun after a stop
replaces them: no row is counted twice.
"""

from __future__ import annotations

import os
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import epoch_day_date
from ..operators import marts, staging
from ..sources.storage import path_exists, read_text, write_text

DAILY_SCHEMA = (
    "event_date timestamp, team string, model string, provider string, call_count bigint, "
    "total_cost_usd double, avg_cost_per_call double, total_input_tokens bigint, total_output_tokens bigint, "
    "avg_latency_ms double, min_latency_ms double, max_latency_ms double, unique_users bigint, "
    "unique_features bigint, fast_response_cost_usd double, slow_response_cost_usd double"
)


class DailyMartStore:
    """A daily team cost mart stored under ``root``, partitioned by event date."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.table = os.path.join(root, "fct_cost_by_team_daily")
        self.totals = os.path.join(root, "usage_totals")
        self.state = os.path.join(root, "_last_merged_id")

    def last_merged_id(self) -> int | None:
        """The last raw id merged, or None before the first merge."""
        text = read_text(self.spark, self.state)
        return int(text) if text else None

    def _record(self, last_id: int) -> None:
        write_text(self.spark, self.state, str(last_id))

    def merge(self, raw: DataFrame, upto_id: int) -> None:
        """Merge raw rows with ``last_merged_id < id <= upto_id`` into the stored mart."""
        last = self.last_merged_id()
        if last is not None and upto_id <= last:
            return
        new = raw.where(F.col("id") <= upto_id)
        if last is not None:
            new = new.where(F.col("id") > last)
        usage = marts.usage_totals(staging.stage_events(new)).withColumn("day", epoch_day_date(F.col("event_date")))
        own = os.path.join(self.totals, f"after={'start' if last is None else last}")

        def days() -> set[date]:
            stored = self.spark.read.schema(usage.schema).parquet(own)
            return {r["day"] for r in stored.select("day").distinct().collect()}

        touched = days() if path_exists(self.spark, own) else set()  # what a stopped merge may have changed
        usage.repartition("day").write.mode("overwrite").partitionBy("day").parquet(own)
        touched |= days()
        if touched:
            totals = self.spark.read.schema(usage.schema).parquet(self.totals).where(F.col("day").isin(*touched))
            daily = marts.daily_mart(totals, ordered=False).withColumn("day", epoch_day_date(F.col("event_date")))
            (
                daily.repartition("day")
                .write.mode("overwrite")
                .option("partitionOverwriteMode", "dynamic")
                .partitionBy("day")
                .parquet(self.table)
            )
        self._record(upto_id)

    def read(self) -> DataFrame:
        """The stored mart; an empty mart before the first merge that touched a day."""
        if path_exists(self.spark, self.table):
            return self.spark.read.parquet(self.table).drop("day")
        return self.spark.createDataFrame([], DAILY_SCHEMA)


def id_cut_points(raw: DataFrame, increments: int) -> list[int]:
    """``increments`` ascending upper ids that split the raw id range evenly."""
    bounds = raw.agg(F.min("id").alias("lo"), F.max("id").alias("hi")).first()
    lo, hi = bounds["lo"], bounds["hi"]
    if lo is None:
        return []
    step = max(1, (hi - lo + 1) // increments)
    cuts = [lo - 1 + step * (i + 1) for i in range(increments - 1)]
    return sorted({c for c in cuts if c < hi} | {hi})
