"""Alerts and the team cost report, derived from the marts."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.columns import usd_sum

#: Default report time: the end of the four weeks the sample tables cover.
DEFAULT_AS_OF = datetime(2026, 3, 2, tzinfo=timezone.utc)
DEFAULT_LOOKBACK = timedelta(hours=1)


def recent_anomalies(
    anomalies: DataFrame,
    as_of: datetime = DEFAULT_AS_OF,
    lookback: timedelta = DEFAULT_LOOKBACK,
) -> DataFrame:
    """Flagged anomaly hours at or after ``as_of - lookback``, highest cost ratio first.

    There is no upper bound, so hours after ``as_of`` count.  The hour compared is
    the truncated ``event_hour``: at 10:20 a one-hour look-back sees the 10:00
    bucket but not the finished 09:00 one.  The time filter applies to the
    finished mart, never below the baseline, so the baseline keeps all history.
    """
    if as_of.tzinfo is None:
        as_of = as_of.replace(tzinfo=timezone.utc)
    cutoff = as_of - lookback
    return (
        anomalies.where(F.col("is_anomaly") & (F.col("event_hour") >= F.lit(cutoff)))
        .select("team", "model", "hourly_cost_usd", "cost_ratio")
        .orderBy(F.desc_nulls_first("cost_ratio"))
    )


def alert_count(alerts: DataFrame) -> DataFrame:
    """Exactly one row: the number of alert rows, 0 when there are none."""
    return alerts.agg(F.count(F.lit(1)).alias("alert_count"))


def team_cost_report(daily: DataFrame, ordered: bool = True) -> DataFrame:
    """Per-team totals re-aggregated from the daily mart, costliest first.

    ``avg_latency_ms`` is the unweighted mean of the daily rows' means, rounded to
    whole milliseconds; cost is summed exactly and rounded to 6 decimals, both half
    away from zero.
    """
    report = daily.groupBy("team").agg(
        F.sum("call_count").alias("total_calls"),
        usd_sum("total_cost_usd", digits=6).alias("total_cost_usd"),
        F.round(F.avg("avg_latency_ms"), 0).alias("avg_latency_ms"),
    )
    return report.orderBy(F.desc_nulls_first("total_cost_usd")) if ordered else report


def report_total(report: DataFrame) -> DataFrame:
    """Grand total of the already rounded team costs; 0 for an empty report."""
    return report.agg(F.coalesce(usd_sum("total_cost_usd"), F.lit(0.0)).alias("total_cost_usd"))
