"""Cost marts built from the staged events.

USD amounts are summed as exact decimals and returned as doubles, so totals do
not depend on summation order or partitioning.  Spark aggregates partially on the
map side before each shuffle; a team or service
account that holds a large share of the rows collapses to one partial row per
task before it is exchanged.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import safe_ratio, usd_sum

#: Latency bands in milliseconds: fast is strictly below, slow strictly above.
FAST_MS = 500
SLOW_MS = 2000


#: The finest grain from which every mart can be built.
USAGE_KEYS = ("event_hour", "event_date", "team", "model", "provider", "user_id", "feature")


def usage_totals(staged: DataFrame, keys: Sequence[str] = USAGE_KEYS, fast_ms: float = FAST_MS, slow_ms: float = SLOW_MS) -> DataFrame:
    """Additive totals per ``keys``: calls, cost, tokens, latency, and cost of fast and slow calls.

    Totals of several sets of events may be put together and summed up again, so
    stored totals serve every mart without another look at the events.
    """
    lat, cost = F.col("latency_ms"), F.col("cost_usd")
    return staged.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("calls"),
        usd_sum("cost_usd").alias("cost_usd"),
        F.sum(F.col("input_tokens").cast("long")).alias("input_tokens"),
        F.sum(F.col("output_tokens").cast("long")).alias("output_tokens"),
        F.sum(lat).alias("latency_ms"),
        F.min(lat).alias("min_latency_ms"),
        F.max(lat).alias("max_latency_ms"),
        usd_sum(F.when(lat < fast_ms, cost).otherwise(F.lit(0.0))).alias("fast_cost_usd"),
        usd_sum(F.when(lat > slow_ms, cost).otherwise(F.lit(0.0))).alias("slow_cost_usd"),
    )


def daily_team_cost(
    staged: DataFrame, fast_ms: float = FAST_MS, slow_ms: float = SLOW_MS, ordered: bool = True
) -> DataFrame:
    """Daily spend mart per event_date, team, model and provider.

    Latency statistics use staged latencies, where a missing latency is 0 and so
    counts as a fast call.  Events are summed up per user and feature first, so the
    distinct counts see few rows.  Rows are ordered by day, newest first, then by
    cost, highest first.
    """
    return daily_mart(usage_totals(staged, USAGE_KEYS[1:], fast_ms, slow_ms), ordered)


def daily_mart(usage: DataFrame, ordered: bool = True) -> DataFrame:
    """The mart of :func:`daily_team_cost` from usage totals."""
    mart = (
        usage.groupBy("event_date", "team", "model", "provider")
        .agg(
            F.sum("calls").alias("call_count"),
            usd_sum("cost_usd").alias("total_cost_usd"),
            F.sum("input_tokens").alias("total_input_tokens"),
            F.sum("output_tokens").alias("total_output_tokens"),
            (F.sum("latency_ms") / F.sum("calls")).alias("avg_latency_ms"),
            F.min("min_latency_ms").alias("min_latency_ms"),
            F.max("max_latency_ms").alias("max_latency_ms"),
            F.count_distinct("user_id").alias("unique_users"),
            F.count_distinct("feature").alias("unique_features"),
            usd_sum("fast_cost_usd").alias("fast_response_cost_usd"),
            usd_sum("slow_cost_usd").alias("slow_response_cost_usd"),
        )
        .select(
            "event_date",
            "team",
            "model",
            "provider",
            "call_count",
            "total_cost_usd",
            (F.col("total_cost_usd") / F.col("call_count")).alias("avg_cost_per_call"),
            "total_input_tokens",
            "total_output_tokens",
            "avg_latency_ms",
            "min_latency_ms",
            "max_latency_ms",
            "unique_users",
            "unique_features",
            "fast_response_cost_usd",
            "slow_response_cost_usd",
        )
    )
    if not ordered:
        return mart
    return mart.orderBy(F.desc_nulls_first("event_date"), F.desc_nulls_first("total_cost_usd"))


def model_efficiency(staged: DataFrame, ordered: bool = True) -> DataFrame:
    """Totals, cost per 1,000 output tokens, throughput and adoption per model and provider.

    ``cost_per_1k_output_tokens`` includes input cost in its numerator;
    ``tokens_per_second`` is a ratio of means.  Both round half away from zero and
    are NULL for a zero divisor.  Ordered by cost per 1,000 tokens, NULLs last.
    """
    return efficiency_mart(usage_totals(staged, ("team", "model", "provider")), ordered)


def efficiency_mart(usage: DataFrame, ordered: bool = True) -> DataFrame:
    """The mart of :func:`model_efficiency` from usage totals."""
    grouped = usage.groupBy("model", "provider").agg(
        F.sum("calls").alias("total_calls"),
        usd_sum("cost_usd").alias("total_cost_usd"),
        (F.sum("latency_ms") / F.sum("calls")).alias("avg_latency_ms"),
        F.sum("output_tokens").alias("total_output_tokens"),
        (F.sum("output_tokens") / F.sum("calls")).alias("_avg_output_tokens"),
        F.count_distinct("team").alias("teams_using_model"),
    )
    agg = grouped.select(
        "model",
        "provider",
        "total_calls",
        "total_cost_usd",
        (F.col("total_cost_usd") / F.col("total_calls")).alias("avg_cost_per_call"),
        "avg_latency_ms",
        "total_output_tokens",
        F.round(safe_ratio(F.col("total_cost_usd"), F.col("total_output_tokens").cast("double")) * 1000, 6).alias(
            "cost_per_1k_output_tokens"
        ),
        F.round(safe_ratio(F.col("_avg_output_tokens"), F.col("avg_latency_ms")) * 1000, 2).alias(
            "tokens_per_second"
        ),
        "teams_using_model",
    )
    return agg if not ordered else agg.orderBy(F.asc_nulls_last("cost_per_1k_output_tokens"))


def hourly_cost(staged: DataFrame) -> DataFrame:
    """Calls, cost and mean latency per active hour, team and model; idle hours have no row."""
    return staged.groupBy("event_hour", "team", "model").agg(
        F.count(F.lit(1)).alias("call_count"),
        usd_sum("cost_usd").alias("hourly_cost_usd"),
        F.avg("latency_ms").alias("avg_latency_ms"),
    )


def hourly_mart(usage: DataFrame) -> DataFrame:
    """The rows of :func:`hourly_cost` from usage totals."""
    return usage.groupBy("event_hour", "team", "model").agg(
        F.sum("calls").alias("call_count"),
        usd_sum("cost_usd").alias("hourly_cost_usd"),
        (F.sum("latency_ms") / F.sum("calls")).alias("avg_latency_ms"),
    )


def cost_baseline(hourly: DataFrame) -> DataFrame:
    """Mean, sample standard deviation and maximum of hourly cost per team and model."""
    return hourly.groupBy("team", "model").agg(
        F.avg("hourly_cost_usd").alias("avg_hourly_cost"),
        F.stddev_samp("hourly_cost_usd").alias("stddev_hourly_cost"),
        F.max("hourly_cost_usd").alias("max_hourly_cost"),
    )


def flag_anomalies(df: DataFrame, k: float = 2.0) -> DataFrame:
    """Add ``cost_ratio`` and ``is_anomaly`` (cost above mean + k standard deviations)."""
    h, avg, sd = F.col("hourly_cost_usd"), F.col("avg_hourly_cost"), F.col("stddev_hourly_cost")
    return df.withColumn("cost_ratio", F.round(safe_ratio(h, avg), 2)).withColumn(
        "is_anomaly", F.coalesce((sd > 0) & (h > avg + F.lit(k) * sd), F.lit(False))
    )


def cost_anomalies(staged: DataFrame, k: float = 2.0, ordered: bool = True) -> DataFrame:
    """Each active team-model hour against its all-history baseline.

    Equivalent to joining hourly cost to its baseline on (team, model), which
    drops NULL keys; the baseline is computed with a window over the same hourly
    rows, so the hourly aggregate is planned once and exchanged once.  A window
    partition holds one row per active hour of one pair, so its size is bounded by
    the length of history, not by the number of events.
    """
    return anomaly_mart(hourly_cost(staged), k, ordered)


def anomaly_mart(hourly: DataFrame, k: float = 2.0, ordered: bool = True) -> DataFrame:
    """The mart of :func:`cost_anomalies` from hourly cost."""
    hourly = hourly.where(F.col("team").isNotNull() & F.col("model").isNotNull())
    pair = Window.partitionBy("team", "model")
    with_base = hourly.select(
        "event_hour",
        "team",
        "model",
        "call_count",
        "hourly_cost_usd",
        "avg_latency_ms",
        F.avg("hourly_cost_usd").over(pair).alias("avg_hourly_cost"),
        F.stddev_samp("hourly_cost_usd").over(pair).alias("stddev_hourly_cost"),
    )
    flagged = flag_anomalies(with_base, k)
    if not ordered:
        return flagged
    return flagged.orderBy(F.desc_nulls_first("event_hour"), F.desc_nulls_first("cost_ratio"))


def latency_band_cost(staged: DataFrame, fast_ms: float = FAST_MS, slow_ms: float = SLOW_MS) -> DataFrame:
    """Calls and spend on fast, middling and slow calls per model and provider.

    Fast is ``latency < fast_ms``, slow is ``latency > slow_ms``, and middling is
    everything else, including latencies exactly at either threshold.
    """
    lat, cost = F.col("latency_ms"), F.col("cost_usd")
    fast = lat < fast_ms
    slow = lat > slow_ms
    return staged.groupBy("model", "provider").agg(
        F.count_if(fast).alias("fast_calls"),
        F.count_if(slow).alias("slow_calls"),
        usd_sum(F.when(fast, cost).otherwise(F.lit(0.0))).alias("fast_cost_usd"),
        usd_sum(F.when(~fast & ~slow, cost).otherwise(F.lit(0.0))).alias("mid_cost_usd"),
        usd_sum(F.when(slow, cost).otherwise(F.lit(0.0))).alias("slow_cost_usd"),
    )


def distinct_reach(staged: DataFrame) -> DataFrame:
    """Exact reach per team over all history: active days and distinct users, features, models."""
    return staged.groupBy("team").agg(
        F.count(F.lit(1)).alias("calls"),
        F.count_distinct("event_date").alias("active_days"),
        F.count_distinct("user_id").alias("unique_users"),
        F.count_distinct("feature").alias("unique_features"),
        F.count_distinct("model").alias("unique_models"),
    )
