"""Metering: turn logged gateway calls into priced, attributed usage events.

Each step is a projection over the call log, so a batch of logged calls or a
stream of them is metered by the same expressions.  Large request and response
bodies are parsed in the scan's stage and never shuffled: repeated log rows are
collapsed by ``call_id`` only after projecting the few metered columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.columns import epoch_day_date, header_value, provider_of
from ..sources.messages import is_json_object, json_object
from .pricing import DEFAULT_MODEL, checked_prices, token_cost, with_rates

UNKNOWN = "unknown"

#: Header carrying each attribution dimension.
ATTRIBUTION_HEADERS = (("team", "x-team"), ("user_id", "x-user-id"), ("feature", "x-feature"))
MODEL_HEADER = "x-model"

REQUEST_SCHEMA = "model variant"
RESPONSE_SCHEMA = "id variant, usage struct<prompt_tokens: int, completion_tokens: int>"


def is_success(status):
    return status.between(200, 299)


def successful_calls(calls: DataFrame) -> DataFrame:
    """Calls answered with a 2xx status; failed and transport-failed calls are dropped."""
    return calls.where(is_success(F.col("status_code")))


def attribution_columns(headers="headers"):
    """Team, user and feature from their headers; a missing header gives 'unknown'."""
    return [
        F.coalesce(header_value(headers, h), F.lit(UNKNOWN)).alias(name) for name, h in ATTRIBUTION_HEADERS
    ]


def attribute_calls(calls: DataFrame) -> DataFrame:
    """``call_id`` with its team, user and feature; values are kept as sent, '' included."""
    return calls.select("call_id", *attribution_columns())


def with_parsed_bodies(calls: DataFrame) -> DataFrame:
    """Parse request and response bodies once each, into ``_request`` and ``_response``.

    Later columns read fields from these structs, so a body is never parsed
    again per extracted field.
    """
    return calls.withColumn("_request", json_object(F.col("request_body"), REQUEST_SCHEMA)).withColumn(
        "_response", json_object(F.col("response_body"), RESPONSE_SCHEMA)
    )


def requested_model():
    """The request's top-level ``model`` when it is a JSON string, else NULL."""
    v = F.col("_request").getField("model")
    return F.when(F.schema_of_variant(v) == F.lit("STRING"), v.cast("string"))


def resolve_models(calls: DataFrame, prices: DataFrame, default_model: str = DEFAULT_MODEL) -> DataFrame:
    """Add ``requested_model``, ``resolved_model`` and ``billed_model``.

    The resolved model is the requested one when the price list names it exactly,
    else ``default_model``; a non-empty ``x-model`` header overrides it without
    validation.
    """
    listed = checked_prices(prices).select(F.col("model").alias("_listed_model"))
    parsed = calls if "_request" in calls.columns else with_parsed_bodies(calls)
    with_req = parsed.withColumn("requested_model", requested_model())
    joined = with_req.join(listed, F.col("requested_model") == F.col("_listed_model"), "left")
    resolved = F.when(F.col("_listed_model").isNotNull(), F.col("requested_model")).otherwise(
        F.lit(default_model)
    )
    override = F.col("_model_header")
    billed = F.when(override.isNotNull() & (override != F.lit("")), override).otherwise(resolved)
    return (
        joined.withColumn("_model_header", header_value("headers", MODEL_HEADER))
        .withColumn("resolved_model", resolved)
        .withColumn("billed_model", billed)
        .drop("_listed_model", "_model_header")
    )


def usage_columns():
    """Token counts (0 when absent or null) and the reply id ('' when absent or not a string).

    Reads the ``_response`` struct added by :func:`with_parsed_bodies`.
    """
    parsed = F.col("_response")
    usage = parsed.getField("usage")
    rid = parsed.getField("id")
    return [
        F.coalesce(usage.getField("prompt_tokens"), F.lit(0)).alias("input_tokens"),
        F.coalesce(usage.getField("completion_tokens"), F.lit(0)).alias("output_tokens"),
        F.coalesce(F.when(F.schema_of_variant(rid) == F.lit("STRING"), rid.cast("string")), F.lit("")).alias(
            "request_id"
        ),
    ]


def parses_as_object(body="response_body"):
    return is_json_object(F.col(body))


def timing_columns():
    """Completion time in whole epoch milliseconds, and latency in ms rounded half-even to 2 places."""
    micros = F.unix_micros(F.col("finished_at")) - F.unix_micros(F.col("started_at"))
    latency = F.bround(micros.cast("decimal(20,0)") / F.lit(1000), 2).cast("double")
    return [F.unix_millis(F.col("finished_at")).alias("event_ts"), latency.alias("latency_ms")]


def distinct_calls(df: DataFrame) -> DataFrame:
    """One row per ``call_id``; rows sharing a call id are identical log copies."""
    return df.dropDuplicates(["call_id"])


def metered_columns(calls: DataFrame, prices: DataFrame, default_model: str = DEFAULT_MODEL) -> DataFrame:
    """Per logged row: the unpriced event fields of a successful call with a parseable reply.

    Keeps ``started_at``, by whose day a stream stores its events.
    """
    ok = with_parsed_bodies(calls.where(is_success(F.col("status_code")) & parses_as_object()))
    return resolve_models(ok, prices, default_model).select(
        "call_id",
        "started_at",
        *timing_columns(),
        *attribution_columns(),
        F.col("billed_model").alias("model"),
        *usage_columns(),
    )


def price_metered(metered: DataFrame, prices: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Price metered calls by their billed model, exactly as named, and derive the provider.

    Columns named in ``keep`` are passed on.
    """
    priced = with_rates(metered, prices)
    cost = token_cost(F.col("input_tokens"), F.col("output_tokens"), F.col("input_rate"), F.col("output_rate"))
    return priced.select(
        "call_id",
        "event_ts",
        "team",
        "user_id",
        "feature",
        "model",
        provider_of("model").alias("provider"),
        "input_tokens",
        "output_tokens",
        F.round(cost, 8).cast("double").alias("cost_usd"),
        "latency_ms",
        "request_id",
        *keep,
    )


def meter_calls(calls: DataFrame, prices: DataFrame, default_model: str = DEFAULT_MODEL) -> DataFrame:
    """One priced, attributed event per distinct successful call with a parseable reply.

    Pricing uses the billed model, exactly as named; the provider is derived from
    the billed model name.  Nothing is trimmed or case-folded.
    """
    return price_metered(distinct_calls(metered_columns(calls, prices, default_model)), prices)


def call_error_rates(calls: DataFrame) -> DataFrame:
    """Daily failure rates per team: HTTP errors and transport failures (NULL status)."""
    status = F.col("status_code")
    per_call = distinct_calls(
        calls.select(
            "call_id",
            epoch_day_date(F.col("started_at")).alias("call_date"),
            attribution_columns()[0],
            "status_code",
        )
    )
    agg = per_call.groupBy("call_date", "team").agg(
        F.count(F.lit(1)).alias("calls"),
        F.count_if(is_success(status)).alias("succeeded"),
        F.count_if(status.isNotNull() & ~is_success(status)).alias("failed_http"),
        F.count_if(status.isNull()).alias("transport_failed"),
    )
    return agg.withColumn(
        "error_rate", ((F.col("failed_http") + F.col("transport_failed")) / F.col("calls")).cast("double")
    )


def billed_vs_requested_model(calls: DataFrame, prices: DataFrame) -> DataFrame:
    """How often successful calls are billed as a model other than the one their request resolved to."""
    ok = calls.where(is_success(F.col("status_code")))
    per_call = distinct_calls(resolve_models(ok, prices).select("call_id", "resolved_model", "billed_model"))
    return (
        per_call.groupBy("resolved_model", "billed_model")
        .agg(F.count(F.lit(1)).alias("calls"))
        .select(
            "resolved_model",
            "billed_model",
            (F.col("billed_model") != F.col("resolved_model")).alias("overridden"),
            "calls",
        )
    )
