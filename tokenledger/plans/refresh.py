"""The hourly refresh: stage, rebuild and publish the marts, check, then alert and report.

The raw events are summed up once, at the finest grain any mart needs.  The totals,
the marts and the check verdicts are stored in the run's folder: later steps read
these small tables instead of the raw events, and a lost executor costs a re-read, not
a rebuild.  Only the twelve check verdicts are collected to the driver.
"""

from __future__ import annotations

import os
from dataclasses import dataclass, field
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..operators import marts, quality, reports, staging
from ..operators.reports import DEFAULT_AS_OF, DEFAULT_LOOKBACK
from .publish import publish


@dataclass
class RefreshResult:
    verdicts: list = field(default_factory=list)
    published: list = field(default_factory=list)
    passed: bool = False
    alerts: DataFrame | None = None
    alert_count: DataFrame | None = None
    report: DataFrame | None = None
    report_total: DataFrame | None = None


def _stored(df: DataFrame, folder: str, name: str) -> DataFrame:
    path = os.path.join(folder, name)
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def hourly_refresh(
    raw: DataFrame,
    work_dir: str,
    as_of: datetime = DEFAULT_AS_OF,
    lookback: timedelta = DEFAULT_LOOKBACK,
) -> RefreshResult:
    """Run one refresh.  A failing check withholds alerts and report; the marts stay published.

    Alerts, their count, the report and its total are stored beside the marts.
    """
    staged = staging.stage_events(raw)
    usage = _stored(marts.usage_totals(staged), work_dir, "usage_totals")
    daily = _stored(marts.daily_mart(usage, ordered=False), work_dir, "fct_cost_by_team_daily")
    efficiency = _stored(marts.efficiency_mart(usage, ordered=False), work_dir, "fct_model_efficiency")
    anomalies = _stored(marts.anomaly_mart(marts.hourly_mart(usage), ordered=False), work_dir, "fct_cost_anomalies")
    result = RefreshResult()
    result.published = publish(
        {"staged": staged, "daily": daily, "efficiency": efficiency, "anomalies": anomalies}
    )
    result.verdicts = _stored(quality.quality_verdicts(raw, staged, daily), work_dir, "check_verdicts").collect()
    result.passed = all(v.failures == 0 for v in result.verdicts)
    if result.passed:
        result.alerts = reports.recent_anomalies(anomalies, as_of, lookback)
        result.alert_count = reports.alert_count(result.alerts)
        result.report = reports.team_cost_report(daily)
        result.report_total = reports.report_total(result.report)
        released = {"recent_anomalies": result.alerts, "alert_count": result.alert_count, "team_cost_report": result.report, "report_total": result.report_total}
        for name, rows in released.items():
            _stored(rows, work_dir, name)
    return result


def refresh_outcome(raw: DataFrame) -> DataFrame:
    """The twelve check verdicts of a refresh, each with whether the report would be produced.

    ``report_produced`` is true exactly when every check has zero failures, which
    is when the refresh releases alerts and the team report.  The window spans
    only the twelve verdict rows.
    """
    staged = staging.stage_events(raw)
    verdicts = quality.quality_verdicts(raw, staged, marts.daily_team_cost(staged, ordered=False))
    produced = F.min(F.col("failures") == 0).over(Window.partitionBy())
    return verdicts.withColumn("report_produced", produced)
