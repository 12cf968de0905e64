"""Approximate queries stay within their stated error bounds against exact answers."""

import math
from collections import defaultdict

from tokenledger import jobs
from tokenledger.operators import approx
from tokenledger.operators.staging import stage_events
from tokenledger.sources.tables import read_raw_events


def _staged_rows(spark, tables_dir):
    return stage_events(read_raw_events(spark, tables_dir)).collect()


def test_approx_unique_users_within_five_percent(spark, small_dir):
    exact = defaultdict(set)
    for r in _staged_rows(spark, small_dir):
        if r.user_id is not None:
            exact[(r.event_date, r.team)].add(r.user_id)
        else:
            exact.setdefault((r.event_date, r.team), set())
    got = {(r.event_date, r.team): r.approx_unique_users for r in jobs.approx_daily_unique_users(spark, small_dir).collect()}
    assert set(got) == set(exact)
    for key, users in exact.items():
        n = len(users)
        assert (got[key] == 0) == (n == 0)
        assert abs(got[key] - n) <= 0.05 * n


def test_approx_quantiles_rank_error(spark, odd_dir):
    values = defaultdict(list)
    for r in _staged_rows(spark, odd_dir):
        if r.latency_ms > 0:
            values[r.model].append(r.latency_ms)
    for r in jobs.approx_latency_quantiles(spark, odd_dir).collect():
        xs = values[r.model]
        assert r.n == len(xs)
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            below = sum(1 for x in xs if x < v)
            at_or_below = sum(1 for x in xs if x <= v)
            assert below <= (q + 0.01) * len(xs)
            assert at_or_below >= (q - 0.01) * len(xs)
            assert min(xs) <= v <= max(xs)


def test_heavy_hitters_bounds(spark, odd_dir):
    rows = _staged_rows(spark, odd_dir)
    total = sum(r.cost_usd for r in rows)
    exact = defaultdict(float)
    for r in rows:
        if r.user_id is not None:
            exact[r.user_id] += r.cost_usd
    got = {r.user_id: r.est_cost_usd for r in jobs.approx_top_spenders(spark, odd_dir).collect()}
    for user, cost in exact.items():
        if cost >= 0.01 * total:
            assert user in got
    for user, est in got.items():
        assert exact[user] >= 0.005 * total
        assert abs(est - exact[user]) <= 0.005 * total


def test_heavy_hitters_with_tiny_sketch_keep_bounds(spark):
    # Made-up usage: one dominant user among many small ones.
    data = [("big", 50.0)] + [(f"u{i}", 1.0) for i in range(200)] + [(None, 5.0)]
    df = spark.createDataFrame(data, "user_id string, cost_usd double").repartition(4)
    total = sum(c for _, c in data)
    got = {r.user_id: r.est_cost_usd for r in approx.approx_top_spenders(df, share=0.01, counters=300).collect()}
    assert "big" in got
    assert abs(got["big"] - 50.0) <= 0.005 * total


def test_sampled_estimate_is_unbiased_in_total(spark, data_root):
    import os

    tables = os.path.join(data_root, "sf0.01")
    staged_total = sum(r.cost_usd for r in _staged_rows(spark, tables))
    est = jobs.sampled_cost_estimate(spark, tables).collect()
    est_total = sum(r.est_cost_usd for r in est)
    stderr = math.sqrt(sum(r.est_cost_stderr ** 2 for r in est))
    assert abs(est_total - staged_total) <= 5 * stderr
