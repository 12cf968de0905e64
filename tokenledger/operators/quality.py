"""Data-quality checks: not-null and uniqueness assertions, replays and reconciliation."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.columns import usd_sum
from ..schemas import EVENT_FIELDS
from .marts import daily_team_cost, hourly_cost, model_efficiency


@dataclass(frozen=True)
class Check:
    """One declared assertion on a named relation."""

    relation: str
    test: str  # "not_null" or "unique"
    column: str


#: The twelve declared checks: raw table, staging view and daily mart.
DEFAULT_CHECKS: tuple[Check, ...] = (
    Check("inference_events", "not_null", "id"),
    Check("inference_events", "not_null", "team"),
    Check("inference_events", "not_null", "cost_usd"),
    Check("inference_events", "unique", "id"),
    Check("stg_inference_events", "not_null", "id"),
    Check("stg_inference_events", "not_null", "team"),
    Check("stg_inference_events", "not_null", "cost_usd"),
    Check("stg_inference_events", "not_null", "model"),
    Check("stg_inference_events", "unique", "id"),
    Check("fct_cost_by_team_daily", "not_null", "event_date"),
    Check("fct_cost_by_team_daily", "not_null", "team"),
    Check("fct_cost_by_team_daily", "not_null", "total_cost_usd"),
)

VERDICT_COLUMNS = ("relation", "test", "column_name", "failures", "should_warn", "should_error")


def null_violations(df: DataFrame, columns: Sequence[str] = ("id", "team", "cost_usd"), key: str = "id") -> DataFrame:
    """One row per checked column and row where that column is NULL, in one scan.

    A row failing two checks appears twice.  The OR of the null tests is pushed to
    the Parquet scan.
    """
    any_null = None
    for c in columns:
        cond = F.col(c).isNull()
        any_null = cond if any_null is None else (any_null | cond)
    failing = F.array_compact(F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in columns]))
    return df.where(any_null).select(F.explode(failing).alias("column_name"), F.col(key).alias("id"))


def duplicate_keys(df: DataFrame, column: str = "request_id") -> DataFrame:
    """Non-NULL values of ``column`` held by more than one row, with their row counts.

    Comparison is exact and '' is a value.  Partial aggregation bounds the shuffle
    even when one value, such as an empty request id, is very frequent.
    """
    return (
        df.where(F.col(column).isNotNull())
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias("n_records"))
        .where(F.col("n_records") > 1)
        .select(F.col(column).cast("string").alias("unique_field"), "n_records")
    )


def _not_null_failures(df: DataFrame, relation: str, columns: Sequence[str]) -> DataFrame:
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    rows = F.array(
        *[
            F.struct(
                F.lit(relation).alias("relation"),
                F.lit("not_null").alias("test"),
                F.lit(c).alias("column_name"),
                F.col(c).alias("failures"),
            )
            for c in columns
        ]
    )
    return counts.select(F.explode(rows).alias("r")).select("r.*")


def _unique_failures(df: DataFrame, relation: str, column: str) -> DataFrame:
    repeated = (
        df.where(F.col(column).isNotNull())
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") > 1)
    )
    return repeated.agg(F.count(F.lit(1)).alias("failures")).select(
        F.lit(relation).alias("relation"),
        F.lit("unique").alias("test"),
        F.lit(column).alias("column_name"),
        "failures",
    )


def run_checks(relations: Mapping[str, DataFrame], checks: Iterable[Check] = DEFAULT_CHECKS) -> DataFrame:
    """Verdicts for declared checks: one row per check with its failure count.

    Not-null checks on one relation share a single aggregate.  A uniqueness check
    counts repeated keys, not rows.  ``should_warn`` and ``should_error`` are both
    ``failures != 0``.
    """
    checks = list(checks)
    parts: list[DataFrame] = []
    by_relation: dict[str, list[str]] = {}
    for chk in checks:
        if chk.test == "not_null":
            by_relation.setdefault(chk.relation, []).append(chk.column)
    for relation, cols in by_relation.items():
        parts.append(_not_null_failures(relations[relation], relation, cols))
    for chk in checks:
        if chk.test == "unique":
            parts.append(_unique_failures(relations[chk.relation], chk.relation, chk.column))
        elif chk.test != "not_null":
            raise ValueError(f"unknown check type {chk.test!r}")
    verdicts = parts[0]
    for p in parts[1:]:
        verdicts = verdicts.unionByName(p)
    failed = F.col("failures") != 0
    return verdicts.select(
        "relation", "test", "column_name", "failures", failed.alias("should_warn"), failed.alias("should_error")
    )


def quality_verdicts(raw: DataFrame, staged: DataFrame, daily: DataFrame) -> DataFrame:
    """The twelve declared checks on the raw table, staging view and daily mart."""
    return run_checks(
        {"inference_events": raw, "stg_inference_events": staged, "fct_cost_by_team_daily": daily}
    )


def duplicate_requests(raw: DataFrame, fields: Sequence[str] = EVENT_FIELDS) -> DataFrame:
    """Groups of raw rows equal in every column but the surrogate id (sink replays).

    Grouping treats NULL as equal to NULL, so undecodable all-NULL rows form one
    group.  ``min`` and ``count`` aggregate partially, so a large group costs one
    partial row per task.
    """
    return (
        raw.groupBy(*fields)
        .agg(F.min("id").alias("first_id"), F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
        .select("first_id", "copies", "request_id")
    )


def dedup_raw_events(raw: DataFrame, fields: Sequence[str] = EVENT_FIELDS) -> DataFrame:
    """Drop sink replays, keeping the copy with the smallest id.

    The copies are equal outside ``id``, so the group key already holds the kept
    row's values; only ``min(id)`` is aggregated, and each row crosses the shuffle
    once.
    """
    return raw.groupBy(*fields).agg(F.min("id").alias("id")).select("id", *fields)


def _agrees(a, b, rel: float):
    return (F.abs(a - b) <= F.lit(rel) * F.greatest(F.abs(a), F.abs(b))) | ((a == 0) & (b == 0))


def cost_totals_reconciliation(staged: DataFrame, rel_tolerance: float = 1e-9) -> DataFrame:
    """One row comparing staged, daily, hourly and per-model totals.

    Each mart is built by its own operator and reduced to a total; the four
    one-row totals are stacked and folded into one row with a conditional
    aggregate, so no join is needed.
    """
    daily = daily_team_cost(staged, ordered=False)
    parts = [
        staged.agg(F.count(F.lit(1)).cast("double").alias("calls"), usd_sum("cost_usd").alias("cost")).withColumn(
            "part", F.lit("staged")
        ),
        daily.agg(F.sum("call_count").cast("double").alias("calls"), usd_sum("total_cost_usd").alias("cost")).withColumn(
            "part", F.lit("daily")
        ),
        model_efficiency(staged, ordered=False)
        .agg(F.lit(None).cast("double").alias("calls"), usd_sum("total_cost_usd").alias("cost"))
        .withColumn("part", F.lit("efficiency")),
        hourly_cost(staged)
        .agg(F.lit(None).cast("double").alias("calls"), usd_sum("hourly_cost_usd").alias("cost"))
        .withColumn("part", F.lit("hourly")),
    ]
    stacked = parts[0]
    for p in parts[1:]:
        stacked = stacked.unionByName(p)

    def pick(part: str, col: str):
        return F.max(F.when(F.col("part") == part, F.col(col)))

    totals = stacked.agg(
        pick("staged", "calls").cast("long").alias("staged_calls"),
        pick("daily", "calls").cast("long").alias("daily_calls"),
        F.coalesce(pick("staged", "cost"), F.lit(0.0)).alias("staged_cost_usd"),
        F.coalesce(pick("daily", "cost"), F.lit(0.0)).alias("daily_cost_usd"),
        F.coalesce(pick("efficiency", "cost"), F.lit(0.0)).alias("efficiency_cost_usd"),
        F.coalesce(pick("hourly", "cost"), F.lit(0.0)).alias("hourly_cost_usd"),
    )
    s = F.col("staged_cost_usd")
    balanced = (
        (F.coalesce(F.col("staged_calls"), F.lit(0)) == F.coalesce(F.col("daily_calls"), F.lit(0)))
        & _agrees(s, F.col("daily_cost_usd"), rel_tolerance)
        & _agrees(s, F.col("efficiency_cost_usd"), rel_tolerance)
        & _agrees(s, F.col("hourly_cost_usd"), rel_tolerance)
    )
    return totals.select(
        F.coalesce(F.col("staged_calls"), F.lit(0)).alias("staged_calls"),
        F.coalesce(F.col("daily_calls"), F.lit(0)).alias("daily_calls"),
        "staged_cost_usd",
        "daily_cost_usd",
        "efficiency_cost_usd",
        "hourly_cost_usd",
        balanced.alias("balanced"),
    )
