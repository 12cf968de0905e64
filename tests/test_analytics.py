"""Hand-built edge cases and brute-force checks for the cost marts and analytics."""

from datetime import datetime

import numpy as np
import pytest
from pyspark.sql import functions as F

from tokenledger import jobs
from tokenledger.operators import analytics, marts, reports, staging
from tokenledger.schemas import RAW_EVENTS_SCHEMA


def _raw(spark, rows):
    """Raw events from (id, event_ts, team, user, feature, model, cost, latency, out_tokens) tuples."""
    full = [
        (i, ts, team, user, feat, model, "p", 10, out, cost, lat, f"r{i}")
        for (i, ts, team, user, feat, model, cost, lat, out) in rows
    ]
    return spark.createDataFrame(full, RAW_EVENTS_SCHEMA)


HOUR_MS = 3_600_000
T0 = 1_767_225_600_000  # 2026-01-01 00:00 UTC


def test_staging_time_buckets_and_padding(spark):
    raw = _raw(spark, [(1, 1704153599999, " Data ", "U1", "f", "M", None, None, 5), (2, None, "x", "u", "f", "m", 1.0, 1.0, 5)])
    rows = staging.stage_events(raw).collect()
    assert len(rows) == 1
    r = rows[0]
    assert r.event_at == datetime(2024, 1, 1, 23, 59, 59)
    assert r.event_hour == datetime(2024, 1, 1, 23, 0)
    assert r.event_date == datetime(2024, 1, 1)
    assert (r.team, r.user_id, r.model, r.cost_usd, r.latency_ms) == ("data", "u1", "m", 0.0, 0.0)


def test_latency_bands_and_fast_null_latency(spark):
    lats = [None, 499.99, 500.0, 2000.0, 2000.01]
    raw = _raw(spark, [(i, T0, "t", "u", "f", "m", 1.0, lat, 5) for i, lat in enumerate(lats)])
    d = marts.daily_team_cost(staging.stage_events(raw)).collect()[0]
    assert (d.fast_response_cost_usd, d.slow_response_cost_usd, d.min_latency_ms) == (2.0, 1.0, 0.0)


def test_efficiency_ratio_of_means_and_null_sort(spark):
    raw = _raw(
        spark,
        [
            (1, T0, "t", "u", "f", "m", 0.0075, 1000.0, 500),
            (2, T0, "t", "u", "f", "m", 0.0025, 3000.0, 0),
            (3, T0, "t", "u", "f", "z", 0.5, 10.0, 0),
        ],
    )
    rows = marts.model_efficiency(staging.stage_events(raw)).collect()
    assert rows[0].model == "m" and rows[-1].model == "z"
    assert rows[0].cost_per_1k_output_tokens == 0.02
    assert rows[0].tokens_per_second == 125.0
    assert rows[-1].cost_per_1k_output_tokens is None


def test_report_latency_is_unweighted_mean_of_days(spark):
    raw = _raw(
        spark,
        [(1, T0, "t", "u", "f", "m", 1.0, 100.0, 5)]
        + [(i, T0 + 24 * HOUR_MS, "t", "u", "f", "m", 1.0, 1000.0, 5) for i in (2, 3, 4)],
    )
    report = reports.team_cost_report(marts.daily_team_cost(staging.stage_events(raw))).collect()
    assert report[0].avg_latency_ms == 550.0


@pytest.mark.parametrize(
    "costs,ratio,flag",
    [([5.0], 1.0, False), ([0.0, 0.0], None, False), ([1, 1, 1, 1, 100], 4.81, False), ([1, 1, 1, 1, 1, 100], 5.71, True)],
)
def test_anomaly_baseline_includes_tested_hour(spark, costs, ratio, flag):
    raw = _raw(spark, [(i, T0 + i * HOUR_MS, "t", "u", "f", "m", float(c), 1.0, 5) for i, c in enumerate(costs)])
    rows = marts.cost_anomalies(staging.stage_events(raw)).collect()
    last = rows[0]  # newest hour first
    assert last.cost_ratio == ratio
    assert last.is_anomaly is flag


def test_null_keys_drop_out_of_anomalies(spark):
    raw = _raw(spark, [(1, T0, None, "u", "f", "m", 1.0, 1.0, 5), (2, T0, "t", "u", "f", None, 1.0, 1.0, 5)])
    assert marts.cost_anomalies(staging.stage_events(raw)).count() == 0


def test_recent_anomalies_lookback_has_no_upper_bound(spark):
    costs = [1, 1, 1, 1, 1, 100]
    raw = _raw(spark, [(i, T0 + i * HOUR_MS, "t", "u", "f", "m", float(c), 1.0, 5) for i, c in enumerate(costs)])
    anomalies = marts.cost_anomalies(staging.stage_events(raw))
    from datetime import timedelta, timezone

    before = datetime(2026, 1, 1, 2, tzinfo=timezone.utc)
    assert reports.recent_anomalies(anomalies, before, timedelta(hours=1)).count() == 1
    after = datetime(2026, 1, 1, 7, tzinfo=timezone.utc)
    assert reports.alert_count(reports.recent_anomalies(anomalies, after, timedelta(hours=1))).first()[0] == 0


def _clip_brute(costs, k=3.0):
    kept = list(costs)
    rounds = 0
    while True:
        rounds += 1
        m = float(np.mean(kept))
        s = float(np.std(kept, ddof=1)) if len(kept) > 1 else None
        if s is None or not s > 0:
            return len(kept), rounds, m, s
        nxt = [c for c in kept if not c > m + k * s]
        if len(nxt) == len(kept):
            return len(kept), rounds, m, s
        kept = nxt


def test_sigma_clipping_matches_brute_force(spark, odd_dir):
    staged = staging.stage_events(spark.read.parquet(f"{odd_dir}/inference_events.parquet"))
    hourly = marts.hourly_cost(staged).where(F.col("team").isNotNull() & F.col("model").isNotNull()).collect()
    groups = {}
    for h in hourly:
        groups.setdefault((h.team, h.model), []).append(h.hourly_cost_usd)
    got = {(r.team, r.model): r for r in analytics.sigma_clipped_baseline(staged).collect()}
    assert set(got) == set(groups)
    for key, costs in groups.items():
        kept, rounds, m, s = _clip_brute(costs)
        r = got[key]
        assert (r.kept_hours, r.removed_hours, r.rounds) == (kept, len(costs) - kept, rounds)
        assert r.clipped_avg == pytest.approx(m, rel=1e-9)
        assert (r.clipped_stddev is None) == (s is None) or (s == 0 and r.clipped_stddev == 0)


def test_sigma_clipping_removes_spike(spark):
    costs = [1.0] * 10 + [1.1] * 10 + [50.0]
    raw = _raw(spark, [(i, T0 + i * HOUR_MS, "t", "u", "f", "m", c, 1.0, 5) for i, c in enumerate(costs)])
    r = analytics.sigma_clipped_baseline(staging.stage_events(raw)).first()
    assert (r.kept_hours, r.removed_hours, r.rounds) == (20, 1, 2)
    assert r.clipped_avg == pytest.approx(1.05)


def test_sessions_cross_midnight(spark):
    day = 24 * HOUR_MS
    # Made-up activity: calls 20 minutes apart straddling UTC midnight, then a long gap.
    ts = [T0 + day - 10 * 60_000, T0 + day + 10 * 60_000, T0 + day + 20 * 60_000, T0 + day + 120 * 60_000]
    raw = _raw(spark, [(i, t, "t", "u", f"f{i % 2}", "m", 1.0, 1.0, 5) for i, t in enumerate(ts)])
    rows = sorted(analytics.user_activity_sessions(staging.stage_events(raw)).collect(), key=lambda r: r.session_start)
    assert [r.calls for r in rows] == [3, 1]
    assert rows[0].distinct_features == 2


def test_top_users_plan_limits_before_exchange(spark, small_dir):
    plan = jobs.top_users_by_cost(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan


def test_cost_totals_balance(spark, odd_dir):
    assert jobs.cost_totals_reconciliation(spark, odd_dir).first().balanced is True
