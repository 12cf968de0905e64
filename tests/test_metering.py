"""Metering edge cases on hand-built call-log rows."""

from datetime import datetime, timedelta, timezone
from decimal import Decimal

import pytest

from tokenledger.operators import metering, pricing
from tokenledger.schemas import CALL_LOG_SCHEMA, PRICE_SCHEMA

T = datetime(2026, 2, 2, 10, 0, 0, tzinfo=timezone.utc)

# Made-up price list and calls for the tests.
PRICES = [
    ("gpt-4o", Decimal("0.00250"), Decimal("0.01000")),
    ("claude-3-opus-20240229", Decimal("0.01500"), Decimal("0.07500")),
    ("llama-3.1-8b-instant", Decimal("0.00005"), Decimal("0.00008")),
    ("grok-2", Decimal("0.00200"), Decimal("0.01000")),
]


def _call(cid, headers, model=None, usage=(1000, 500), status=200, body=None, rid="chatcmpl-x"):
    req = '{"messages": []}' if model is None else f'{{"model": "{model}", "messages": []}}'
    if body is None:
        body = "{}" if usage is None else f'{{"id": "{rid}", "usage": {{"prompt_tokens": {usage[0]}, "completion_tokens": {usage[1]}}}}}'
    return (cid, headers, req, body, status, T, T + timedelta(microseconds=1_234_565))


@pytest.fixture()
def prices(spark):
    return spark.createDataFrame(PRICES, PRICE_SCHEMA)


def _meter(spark, prices, rows):
    calls = spark.createDataFrame(rows, CALL_LOG_SCHEMA)
    return {r.call_id: r for r in metering.meter_calls(calls, prices).collect()}


def test_model_resolution_and_pricing(spark, prices):
    rows = [
        _call("a", {"x-team": "t"}, "gpt-4o", (1000, 500)),
        _call("b", {"x-model": "claude-3-opus-20240229"}, "gpt-4o", (40, 300)),
        _call("c", {}, "llama-3.1-8b-instant", (1, 1)),
        _call("d", {"x-model": ""}, "not-listed", (1000, 1000)),
        _call("e", {"x-model": "gpt-custom"}, "gpt-4o", (1000, 1000)),
        _call("f", {"x-model": "GPT-4o"}, "gpt-4o", (1000, 1000)),
        _call("g", {"x-model": "grok-2"}, "gpt-4o", None),
    ]
    got = _meter(spark, prices, rows)
    expect = {
        "a": ("gpt-4o", "openai", 0.0075),
        "b": ("claude-3-opus-20240229", "anthropic", 0.0231),
        "c": ("llama-3.1-8b-instant", "groq", 0.00000013),
        "d": ("llama-3.3-70b-versatile", "groq", 0.00138),
        "e": ("gpt-custom", "openai", 0.00138),
        "f": ("GPT-4o", "unknown", 0.00138),
        "g": ("grok-2", "xai", 0.0),
    }
    for cid, (model, provider, cost) in expect.items():
        assert (got[cid].model, got[cid].provider) == (model, provider), cid
        assert got[cid].cost_usd == pytest.approx(cost, abs=1e-12), cid


def test_attribution_header_case_and_last_match(spark):
    rows = [
        _call("a", {"X-Team": "Upper", "x-user-id": "u1"}),
        _call("c", {"x-team": "", "x-feature": " padded "}),
    ]
    calls = spark.createDataFrame(rows, CALL_LOG_SCHEMA)
    # Spark's map() keeps entry order, as stored maps do; a Python dict would not.
    ordered = spark.sql("SELECT 'b' AS call_id, map('x-team', 'first', 'X-TEAM', 'second') AS headers")
    got = {r.call_id: r for r in metering.attribute_calls(calls.select("call_id", "headers").unionByName(ordered)).collect()}
    assert (got["a"].team, got["a"].user_id, got["a"].feature) == ("Upper", "u1", "unknown")
    assert got["b"].team == "second"
    assert (got["c"].team, got["c"].feature) == ("", " padded ")


def test_failures_broken_replies_and_repeats(spark, prices):
    ok = _call("ok", {}, "gpt-4o")
    rows = [
        ok,
        ok,  # a log line shipped twice
        _call("err", {}, "gpt-4o", status=503, body='{"error": {"message": "overloaded"}}'),
        _call("transport", {}, "gpt-4o", status=None, body=None),
        _call("trunc", {}, "gpt-4o", body='{"id": "x", "usa'),
        _call("nullusage", {}, "gpt-4o", body='{"id": "y", "usage": null}'),
        _call("nulltokens", {}, "gpt-4o", body='{"usage": {"prompt_tokens": null, "completion_tokens": 7}}'),
    ]
    rows[3] = ("transport", {}, '{"model": "gpt-4o"}', None, None, T, None)
    got = _meter(spark, prices, rows)
    assert set(got) == {"ok", "nullusage", "nulltokens"}
    assert (got["nullusage"].input_tokens, got["nullusage"].output_tokens, got["nullusage"].request_id) == (0, 0, "y")
    assert (got["nulltokens"].input_tokens, got["nulltokens"].output_tokens, got["nulltokens"].request_id) == (0, 7, "")


def test_timing_rounds_half_even_and_truncates_milliseconds(spark, prices):
    got = _meter(spark, prices, [_call("a", {}, "gpt-4o")])["a"]
    assert got.latency_ms == 1234.56  # 1234.565 ms rounds half to even
    assert got.event_ts == int((T + timedelta(microseconds=1_234_565)).timestamp() * 1000)


def test_price_list_with_repeated_model_is_rejected(spark):
    dup = spark.createDataFrame(PRICES + [PRICES[0]], PRICE_SCHEMA)
    with pytest.raises(pricing.DuplicateModelError):
        pricing.price_catalog(dup)
