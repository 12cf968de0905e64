"""Physical-plan properties: JVM-side expressions, broadcast pricing, single scans, pruning."""

import re

import pytest

from tokenledger import jobs
from tokenledger.operators import marts, staging
from tokenledger.sources.tables import read_raw_events

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "MapInPandas", "FlatMapGroupsInPandas")
#: Jobs that run Python inside tasks on purpose (a per-task sketch).
PYTHON_ALLOWED = {"approx_top_spenders"}
BATCH_JOBS = [
    "staged_events", "daily_team_cost", "model_efficiency", "cost_anomalies", "latency_band_cost",
    "distinct_reach", "team_cost_report", "priced_usage", "cost_audit", "unpriced_model_spend",
    "quality_verdicts", "dedup_raw_events", "decode_event_messages", "meter_call_log",
    "user_activity_sessions", "exact_latency_percentiles", "top_users_by_cost", "sigma_clipped_baseline",
    "trailing_cost_anomalies", "approx_top_spenders", "call_attribution", "model_resolution",
]


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", BATCH_JOBS)
def test_no_python_in_batch_jobs(spark, small_dir, name):
    plan = _plan(getattr(jobs, name)(spark, small_dir))
    uses_python = any(node in plan for node in PYTHON_NODES)
    assert uses_python == (name in PYTHON_ALLOWED), name


def test_pricing_broadcasts_the_price_list(spark, small_dir):
    assert "BroadcastHashJoin" in _plan(jobs.priced_usage(spark, small_dir))


def test_anomaly_mart_scans_once(spark, small_dir):
    plan = _plan(jobs.cost_anomalies(spark, small_dir))
    assert plan.count("FileScan parquet") == 1


def test_marts_prune_columns_and_push_filters(spark, small_dir):
    plan = _plan(jobs.daily_team_cost(spark, small_dir))
    scan = re.search(r"FileScan parquet [^\n]*", plan).group(0)
    assert "IsNotNull(event_ts)" in scan
    columns = [c.split("#")[0] for c in re.search(r"FileScan parquet [^\[]*\[([^\]]*)\]", scan).group(1).split(",")]
    assert "request_id" not in columns and "id" not in columns
    assert "event_ts" in columns


def test_daily_mart_is_invariant_under_repartitioning(spark, odd_dir):
    raw = read_raw_events(spark, odd_dir)
    a = marts.daily_team_cost(staging.stage_events(raw), ordered=False)
    b = marts.daily_team_cost(staging.stage_events(raw.repartition(7, "team")), ordered=False)
    key = ["event_date", "team", "model", "provider", "call_count", "unique_users", "unique_features",
           "total_input_tokens", "total_output_tokens", "min_latency_ms", "max_latency_ms",
           "total_cost_usd", "fast_response_cost_usd", "slow_response_cost_usd"]
    assert a.select(*key).exceptAll(b.select(*key)).count() == 0
    assert b.select(*key).exceptAll(a.select(*key)).count() == 0
