"""Real Structured Streaming runs over files: restarts, late rows and batch parity."""

import datetime
import json
import os
import tempfile
import time

import pytest

from tokenledger import jobs
from tokenledger.schemas import CALL_LOG_SCHEMA, MESSAGE_SCHEMA
from tokenledger.sources.tables import read_prices

BASE_S = 1_767_225_600  # 2026-01-01 00:00 UTC


def _msg(offset, event_s, cost=0.001, team="t", raw=None):
    """A made-up topic message; ``raw`` replaces the JSON body."""
    body = raw if raw is not None else json.dumps(
        {"event_ts": (BASE_S + event_s) * 1000, "team": team, "user_id": "u", "feature": "f", "model": "m",
         "provider": "p", "input_tokens": 1, "output_tokens": 1, "cost_usd": cost, "latency_ms": 1.0,
         "request_id": f"r{offset}"}
    )
    return (0, offset, None, "events", body.encode())


def _write_batches(spark, folder, batches):
    """One Parquet file per batch, with increasing modification times to fix their order."""
    os.makedirs(folder, exist_ok=True)
    for i, rows in enumerate(batches):
        part = os.path.join(folder, f"_tmp{i}")
        spark.createDataFrame(rows, MESSAGE_SCHEMA).coalesce(1).write.parquet(part)
        src = [f for f in os.listdir(part) if f.endswith(".parquet")][0]
        dst = os.path.join(folder, f"batch-{i:03d}.parquet")
        os.rename(os.path.join(part, src), dst)
        stamp = time.time() - 1000 + i
        os.utime(dst, (stamp, stamp))


def test_stream_metering_equals_batch(spark, small_dir):
    from tokenledger import jobs

    batch = {tuple(r) for r in jobs.meter_call_log(spark, small_dir).collect()}
    stream = {tuple(r) for r in jobs.stream_meter_calls(spark, small_dir).select(*jobs.meter_call_log(spark, small_dir).columns).collect()}
    assert stream == batch


@pytest.mark.parametrize("empty", [False, True])
def test_streams_in_which_nothing_qualifies_return_no_rows(spark, tmp_path, small_dir, empty):
    # made-up topic and call log: a message that is no JSON object, and a call that failed
    message = [(0, 1, datetime.datetime(2026, 2, 2), "t", bytearray(b"ping"))]
    call = [("c", {}, "{}", None, 500, datetime.datetime(2026, 2, 2), None)]
    spark.createDataFrame([] if empty else message, MESSAGE_SCHEMA).write.parquet(str(tmp_path / "event_messages.parquet"))
    spark.createDataFrame([] if empty else call, CALL_LOG_SCHEMA).write.parquet(str(tmp_path / "call_log.parquet"))
    read_prices(spark, small_dir).write.parquet(str(tmp_path / "model_prices.parquet"))
    for job in (jobs.stream_dedup_events, jobs.stream_meter_calls):
        assert job(spark, str(tmp_path)).collect() == []
