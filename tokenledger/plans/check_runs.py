"""The history of the daily data-quality checks, and since when each check fails.

A run of day D sees all rows up to D.  Building its relations anew for every day would read
the events as often as there are days.  Instead each failure is dated once: a missing value
on the day of its row, a repeated key on the day of its second row.  Running sums over the
days then give what each run finds.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.columns import SECONDS_PER_DAY
from ..operators.quality import DEFAULT_CHECKS, Check
from ..operators.staging import stage_events

VERDICT_SCHEMA = "relation string, test string, column_name string, failures bigint, run_date date"
#: Day of rows without an event time; every run sees them.
ALWAYS = "0001-01-01"


def _day_of(seconds: Column) -> Column:
    return F.date_from_unix_date(F.floor(seconds / SECONDS_PER_DAY).cast("int"))


def _missing(rows: DataFrame, checks: Sequence[Check]) -> DataFrame:
    """Missing values by day for the not-null checks on one relation."""
    counts = rows.groupBy("day").agg(*(F.count_if(F.col(c.column).isNull()).alias(f"c{i}") for i, c in enumerate(checks)))
    found = [F.struct(F.lit(c.relation).alias("relation"), F.lit(c.test).alias("test"), F.lit(c.column).alias("column_name"), F.col(f"c{i}").alias("failures")) for i, c in enumerate(checks)]
    return counts.select("day", F.inline(F.array(*found)))


def _repeated(rows: DataFrame, check: Check) -> DataFrame:
    """Keys by the day on which their second row came.

    Rows are counted by key and day first, so the list of a key is never longer than
    there are days, however often it occurs.
    """
    by_day = rows.where(F.col(check.column).isNotNull()).groupBy(check.column, "day").agg(F.count(F.lit(1)).alias("n"))
    days = by_day.groupBy(check.column).agg(F.sort_array(F.collect_list(F.struct("day", "n"))).alias("days")).where("size(days) > 1 or days[0].n > 1")
    second = F.when(F.col("days")[0]["n"] > 1, F.col("days")[0]["day"]).otherwise(F.get("days", F.lit(1))["day"])
    count = days.groupBy(second.alias("day")).agg(F.count(F.lit(1)).alias("failures"))
    return count.select("day", F.lit(check.relation).alias("relation"), F.lit(check.test).alias("test"), F.lit(check.column).alias("column_name"), "failures")


def daily_runs(raw: DataFrame, checks: Sequence[Check] = DEFAULT_CHECKS) -> DataFrame:
    """What each check finds in the run of every day with timed rows: ``run_date`` and the check's ``failures``."""
    staged = stage_events(raw).withColumn("day", _day_of(F.unix_seconds("event_at")))
    marts = staged.groupBy("day", "team", "model", "provider").agg(F.max("event_date").alias("event_date"), F.sum("cost_usd").alias("total_cost_usd"))
    relations = {
        "inference_events": raw.withColumn("day", F.coalesce(_day_of(F.expr("event_ts div 1000")), F.lit(ALWAYS).cast("date"))),
        "stg_inference_events": staged,
        "fct_cost_by_team_daily": marts,
    }
    parts = [_repeated(relations[c.relation], c) for c in checks if c.test == "unique"]
    for name, rows in relations.items():
        parts.append(_missing(rows, [c for c in checks if c.relation == name and c.test == "not_null"]))
    runs = staged.select("day").distinct()
    declared = F.array(*(F.struct(F.lit(c.relation).alias("relation"), F.lit(c.test).alias("test"), F.lit(c.column).alias("column_name")) for c in checks))
    runs = runs.select("day", F.inline(declared)).withColumns({"failures": F.lit(0).cast("long"), "is_run": F.lit(True)})
    found = reduce(DataFrame.unionByName, parts).withColumn("is_run", F.lit(False)).unionByName(runs)
    check = ["relation", "test", "column_name"]
    daily = found.groupBy(*check, "day").agg(F.sum("failures").alias("failures"), F.max("is_run").alias("is_run"))
    so_far = F.sum("failures").over(Window.partitionBy(*check).orderBy("day"))
    return daily.withColumn("failures", so_far).where("is_run").select(*check, "failures", F.col("day").alias("run_date"))


def store_runs(runs: DataFrame, path: str) -> None:
    """Add the verdicts of runs to the stored history; a repeated run replaces its earlier verdicts."""
    writer = runs.repartition("run_date").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy("run_date").parquet(path)


def run_history(spark: SparkSession, path: str) -> DataFrame:
    """All stored verdicts, each with ``failing_since``: the first run of the unbroken series of failures that it belongs to."""
    runs = spark.read.schema(VERDICT_SCHEMA).parquet(path)
    by_check = Window.partitionBy("relation", "test", "column_name")
    passed = F.max(F.when(F.col("failures") == 0, F.col("run_date"))).over(by_check.orderBy("run_date"))
    series = Window.partitionBy("relation", "test", "column_name", "last_pass")
    since = F.min(F.when(F.col("failures") > 0, F.col("run_date"))).over(series)
    runs = runs.withColumn("last_pass", passed).withColumn("failing_since", F.when(F.col("failures") > 0, since))
    return runs.select("run_date", "relation", "test", "column_name", "failures", "failing_since")
