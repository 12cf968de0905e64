"""Causes of anomalies and replayed alerts against a plain search over all slices and runs."""

from collections import defaultdict
from datetime import datetime, timedelta
from itertools import product
from statistics import mean, stdev

import pytest

from tokenledger import jobs
from tokenledger.operators.causes import CAUSE_COLUMNS, alert_replay, anomaly_causes

SCHEMA = "event_at timestamp, event_hour timestamp, team string, model string, user_id string, feature string, provider string, cost_usd double, latency_ms double"
START = datetime(2026, 3, 1)


def events(rows):
    """(hour, user, feature, cost) of one team and model as staged events."""
    at = lambda hour: START + timedelta(hours=hour)
    return [(at(h), at(h), "ads", "gpt-4o", user, feature, "openai", float(cost), 1.0) for h, user, feature, cost in rows]


def hourly_costs(rows):
    hours = defaultdict(lambda: defaultdict(float))
    for r in rows:
        if r["team"] is not None and r["model"] is not None:
            hours[r["team"], r["model"]][r["event_hour"]] += r["cost_usd"]
    return hours


def stands_out(costs, cost):
    return len(costs) > 1 and stdev(costs) > 0 and cost > mean(costs) + 2 * stdev(costs)


def all_causes(rows, limit=0.5):
    found = {}
    for (team, model), hours in hourly_costs(rows).items():
        own = [r for r in rows if r["team"] == team and r["model"] == model]
        average = mean(hours.values())
        for hour, cost in hours.items():
            if not stands_out(list(hours.values()), cost):
                continue
            now, ever = defaultdict(float), defaultdict(float)
            for r in own:
                for fixed in product((True, False), repeat=3):
                    part = tuple((c, r[c]) for c, f in zip(CAUSE_COLUMNS, fixed) if f)
                    ever[part] += r["cost_usd"]
                    if r["event_hour"] == hour:
                        now[part] += r["cost_usd"]
            shares = {part: (now[part] - ever[part] / len(hours)) / (cost - average) for part in now}
            reach = {part for part, share in shares.items() if share >= limit}
            for part in reach:
                if not any(set(part) < set(other) for other in reach):
                    values = dict(part)
                    found[hour, team, model, ",".join(values), *(values.get(c) for c in CAUSE_COLUMNS)] = shares[part]
    return found


def check_causes(result, rows):
    got = {tuple(r)[:-1]: r["share"] for r in result.collect()}
    assert got == pytest.approx(all_causes(rows), rel=1e-6)
    return got


def test_a_planted_burst_is_traced(spark):
    usual = [(h, user, feature, 1) for h in range(12) for user in ("ann", "bob", None) for feature in ("chat", "search")]
    shared = [(20, user, "search", 9) for user in ("ann", "bob", None)]
    refund = [(3, "eve", "chat", -4)]
    for extra, causes in (
        ([(5, "bob", "chat", 90)], {("user_id,feature,provider", "bob", "chat", "openai")}),
        ([(5, None, None, 90)], {("user_id,feature,provider", None, None, "openai")}),
        (shared, {("feature,provider", None, "search", "openai")}),
        ([*refund, (5, "eve", "chat", 30), (5, "ann", "chat", 30)], None),
    ):
        staged = spark.createDataFrame(events(usual + extra), SCHEMA)
        got = check_causes(anomaly_causes(staged), staged.collect())
        assert got and (causes is None or {key[3:] for key in got} == causes)


def all_alerts(rows):
    found = {}
    for (team, model), hours in hourly_costs(rows).items():
        for hour, cost in hours.items():
            known = [c for h, c in hours.items() if h <= hour]
            if stands_out(known, cost):
                found[hour + timedelta(hours=1), team, model] = stands_out(list(hours.values()), cost)
    return found


def check_alerts(result, rows):
    got = {(r["run_at"], r["team"], r["model"]): r["still_anomaly"] for r in result.collect()}
    assert got == all_alerts(rows)
    return got


def test_later_hours_change_only_whether_an_alert_still_holds(spark):
    rows = events([(h, "ann", "chat", 1 + h % 2) for h in range(10)] + [(10, "ann", "chat", 9)])
    later = events([(h, "ann", "chat", 50) for h in range(12, 20)])
    first, both = spark.createDataFrame(rows, SCHEMA), spark.createDataFrame(rows + later, SCHEMA)
    run = (START + timedelta(hours=11), "ads", "gpt-4o")
    assert check_alerts(alert_replay(first), first.collect()) == {run: True}
    assert check_alerts(alert_replay(both), both.collect())[run] is False


def test_no_events(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert anomaly_causes(none).collect() == alert_replay(none).collect() == []


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_jobs(spark, request, folder):
    tables = request.getfixturevalue(folder)
    rows = jobs.staged_events(spark, tables).collect()
    check_causes(jobs.anomaly_causes(spark, tables), rows)
    check_alerts(jobs.alert_replay(spark, tables), rows)
