"""The price list and token pricing.

Rates are USD per 1,000 tokens with at most five decimals, so a price computed in
decimal arithmetic is exact at eight decimals and needs no float rounding.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.columns import normalize_dimension, provider_of, usd_sum

#: Rates charged for a model the price list lacks (USD per 1,000 input / output tokens).
FALLBACK_INPUT_RATE = Decimal("0.00059")
FALLBACK_OUTPUT_RATE = Decimal("0.00079")

#: Model billed when a request names no priced model.
DEFAULT_MODEL = "llama-3.3-70b-versatile"

#: A price list up to this many rows is broadcast to the pricing joins.
MAX_BROADCAST_PRICES = 200_000

RATE_TYPE = "decimal(10,5)"


class DuplicateModelError(ValueError):
    """The price list names a model more than once, so a price lookup is ambiguous."""


def checked_prices(prices: DataFrame, max_broadcast_rows: int = MAX_BROADCAST_PRICES) -> DataFrame:
    """Validate the price list and return it ready for a pricing join.

    Raises :class:`DuplicateModelError` when a model appears twice.  One small
    aggregate over the dimension gives both its row count and its distinct-model
    count; the list is marked for broadcast only when the count is within
    ``max_broadcast_rows``, otherwise Spark plans an ordinary shuffle join.
    """
    stats = prices.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.col("model")).alias("named"),
        F.count_distinct(F.col("model")).alias("distinct_models"),
    ).first()
    if stats["named"] != stats["distinct_models"]:
        raise DuplicateModelError(
            f"price list names {stats['named']} models but only {stats['distinct_models']} distinct ones"
        )
    typed = prices.select(
        F.col("model"),
        F.col("input_rate").cast(RATE_TYPE).alias("input_rate"),
        F.col("output_rate").cast(RATE_TYPE).alias("output_rate"),
    ).where(F.col("model").isNotNull())
    return F.broadcast(typed) if stats["rows"] <= max_broadcast_rows else typed


def price_catalog(prices: DataFrame) -> DataFrame:
    """The validated price list with each model's vendor."""
    return checked_prices(prices).select(
        "model", "input_rate", "output_rate", provider_of("model").alias("provider")
    )


def token_cost(input_tokens: Column, output_tokens: Column, input_rate: Column, output_rate: Column) -> Column:
    """Exact cost in USD as ``decimal(.., 8)``: (in x in_rate + out x out_rate) / 1000."""
    per_thousand = input_tokens.cast("decimal(12,0)") * input_rate + output_tokens.cast(
        "decimal(12,0)"
    ) * output_rate
    return per_thousand * F.lit(Decimal("0.001"))


def with_rates(
    df: DataFrame,
    prices: DataFrame,
    model_col: str = "model",
    fallback_input: Decimal = FALLBACK_INPUT_RATE,
    fallback_output: Decimal = FALLBACK_OUTPUT_RATE,
) -> DataFrame:
    """Attach ``input_rate``, ``output_rate`` and ``rate_source`` by exact model match.

    The lookup is case-sensitive and untrimmed; a NULL or unlisted model takes the
    fallback rates.
    """
    p = checked_prices(prices).select(
        F.col("model").alias("_price_model"),
        F.col("input_rate").alias("_input_rate"),
        F.col("output_rate").alias("_output_rate"),
    )
    joined = df.join(p, df[model_col] == p["_price_model"], "left")
    listed = F.col("_price_model").isNotNull()
    return joined.select(
        *[df[c] for c in df.columns],
        F.coalesce(F.col("_input_rate"), F.lit(fallback_input).cast(RATE_TYPE)).alias("input_rate"),
        F.coalesce(F.col("_output_rate"), F.lit(fallback_output).cast(RATE_TYPE)).alias("output_rate"),
        F.when(listed, F.lit("listed")).otherwise(F.lit("fallback")).alias("rate_source"),
    )


def priced_usage(raw: DataFrame, prices: DataFrame) -> DataFrame:
    """Price each raw event with both token counts present; the cost is exact, returned as double."""
    usable = raw.where(F.col("input_tokens").isNotNull() & F.col("output_tokens").isNotNull()).select(
        "id", "model", "input_tokens", "output_tokens"
    )
    rated = with_rates(usable, prices)
    cost = token_cost(F.col("input_tokens"), F.col("output_tokens"), F.col("input_rate"), F.col("output_rate"))
    return rated.select(
        "id",
        "model",
        "input_tokens",
        "output_tokens",
        F.round(cost, 8).cast("double").alias("expected_cost_usd"),
        "rate_source",
    )


def cost_audit(raw: DataFrame, prices: DataFrame) -> DataFrame:
    """Raw events whose recorded cost differs from the price of their tokens.

    The recorded cost is first rounded to 8 decimals half away from zero, which
    removes float noise; what remains is a real difference, such as a cost metered
    with an older price list.  A recorded cost that is no number of dollars, such as
    NaN, always differs.
    """
    usable = raw.where(
        F.col("input_tokens").isNotNull() & F.col("output_tokens").isNotNull() & F.col("cost_usd").isNotNull()
    ).select("id", "model", "input_tokens", "output_tokens", "cost_usd")
    rated = with_rates(usable, prices)
    expected = F.round(
        token_cost(F.col("input_tokens"), F.col("output_tokens"), F.col("input_rate"), F.col("output_rate")), 8
    )
    recorded = F.round(F.col("cost_usd").try_cast("decimal(38,18)"), 8)
    return (
        rated.select("id", "model", "cost_usd", expected.alias("_expected"), recorded.alias("_recorded"))
        .where(~F.col("_recorded").eqNullSafe(F.col("_expected")))
        .select(
            "id",
            "model",
            "cost_usd",
            F.col("_expected").cast("double").alias("expected_cost_usd"),
            F.coalesce((F.col("_recorded") - F.col("_expected")).cast("double"), F.col("cost_usd") - F.col("_expected").cast("double")).alias("difference_usd"),
        )
    )


def provider_classification(raw: DataFrame) -> DataFrame:
    """Every distinct raw model name with its vendor by prefix, and its raw row count."""
    return (
        raw.where(F.col("model").isNotNull())
        .groupBy("model")
        .agg(F.count(F.lit(1)).alias("calls"))
        .select("model", provider_of("model").alias("provider_class"), "calls")
    )


def unpriced_model_spend(raw: DataFrame, prices: DataFrame) -> DataFrame:
    """Spend on models the price list lacks, with a hint whether case or padding caused the miss."""
    p = checked_prices(prices).select(F.col("model").alias("_listed"))
    unlisted = (
        raw.where(F.col("model").isNotNull())
        .join(p, F.col("model") == F.col("_listed"), "left_anti")
        .groupBy("model")
        .agg(
            F.count(F.lit(1)).alias("calls"),
            F.coalesce(usd_sum("cost_usd"), F.lit(0.0)).alias("cost_usd"),
        )
        .withColumn("normalized_model", normalize_dimension("model"))
    )
    hinted = unlisted.join(p, F.col("normalized_model") == F.col("_listed"), "left")
    return hinted.select(
        "model",
        "normalized_model",
        F.col("_listed").isNotNull().alias("listed_after_normalizing"),
        "calls",
        "cost_usd",
    )


#: A dated alias ends in an ISO date, e.g. ``-2026-01-15``; the canonical name drops it.
DATED_ALIAS_SUFFIX = r"-[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def canonical_model(model) -> Column:
    """Lower-case, trimmed model name without a trailing dated-alias suffix."""
    return F.regexp_replace(normalize_dimension(model), DATED_ALIAS_SUFFIX, "")


def fallback_repricing(raw: DataFrame, prices: DataFrame) -> DataFrame:
    """What calls billed at fallback rates would cost at their canonical model's rates.

    For each raw model missing from the price list: its canonical name (case,
    padding and a dated suffix removed), whether the list has that name, the
    calls, the recorded cost, the exact fallback price of the tokens and the exact
    price at the canonical model's rates (NULL when the canonical name is unlisted
    too).  Only rows with both token counts are priced.
    """
    listed = checked_prices(prices)
    unlisted = raw.where(F.col("model").isNotNull()).join(
        listed.select(F.col("model").alias("_listed")), F.col("model") == F.col("_listed"), "left_anti"
    )
    canon = listed.select(
        F.col("model").alias("_canon"), F.col("input_rate").alias("_cin"), F.col("output_rate").alias("_cout")
    )
    with_canon = unlisted.withColumn("canonical_model", canonical_model("model")).join(
        canon, F.col("canonical_model") == F.col("_canon"), "left"
    )
    priced = F.col("input_tokens").isNotNull() & F.col("output_tokens").isNotNull()
    fallback = token_cost(
        F.col("input_tokens"),
        F.col("output_tokens"),
        F.lit(FALLBACK_INPUT_RATE).cast(RATE_TYPE),
        F.lit(FALLBACK_OUTPUT_RATE).cast(RATE_TYPE),
    )
    at_canonical = token_cost(F.col("input_tokens"), F.col("output_tokens"), F.col("_cin"), F.col("_cout"))
    agg = with_canon.groupBy("model", "canonical_model").agg(
        F.max(F.col("_canon").isNotNull()).alias("canonical_listed"),
        F.count(F.lit(1)).alias("calls"),
        F.count_if(priced).alias("priced_calls"),
        F.coalesce(usd_sum("cost_usd"), F.lit(0.0)).alias("recorded_cost_usd"),
        F.sum(F.when(priced, fallback)).alias("_fallback"),
        F.sum(F.when(priced, at_canonical)).alias("_canonical"),
    )
    return agg.select(
        "model",
        "canonical_model",
        "canonical_listed",
        "calls",
        "priced_calls",
        "recorded_cost_usd",
        F.coalesce(F.col("_fallback"), F.lit(0)).cast("double").alias("fallback_cost_usd"),
        F.when(F.col("canonical_listed"), F.coalesce(F.col("_canonical"), F.lit(0))).cast("double").alias(
            "canonical_cost_usd"
        ),
    )
