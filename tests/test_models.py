"""Models: held-out accuracy, exact behaviour on patterned input, stable clustering."""

import os
from datetime import datetime

import pytest

from tokenledger import jobs
from tokenledger.operators.staging import stage_events
from tokenledger.schemas import RAW_EVENTS_SCHEMA

HOUR_MS = 3_600_000
T0 = 1_767_225_600_000  # 2026-01-01 00:00 UTC


def _raw(spark, rows):
    full = [(i, ts, team, user, "f", model, prov, tin, tout, cost, lat, f"r{i}")
            for (i, ts, team, user, model, prov, tin, tout, cost, lat) in rows]
    return spark.createDataFrame(full, RAW_EVENTS_SCHEMA)


def test_ordered_mart(spark, odd_dir):
    rows = [(r.event_date, r.total_cost_usd) for r in jobs.daily_team_cost(spark, odd_dir).collect()]
    assert rows == sorted(rows, reverse=True)
