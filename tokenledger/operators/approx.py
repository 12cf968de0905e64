"""Approximate aggregates with stated error bounds and bounded memory per task."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.columns import usd_sum

#: Log2 of the sketch's registers: a standard error of 0.6%, and exact counts of small groups.
UNIQUE_USERS_LOG2K = 14
#: Greenwald-Khanna accuracy: rank error at most 1 / accuracy (0.05%).
QUANTILE_ACCURACY = 2000
#: Counters kept per task by the heavy-hitter sketch; estimate error is at most total / (counters + 1).
HEAVY_HITTER_COUNTERS = 1000
HEAVY_HITTER_SHARE = 0.01


def approx_daily_unique_users(staged: DataFrame, log2k: int = UNIQUE_USERS_LOG2K) -> DataFrame:
    """Approximate distinct users per day and team with a HyperLogLog sketch."""
    return staged.groupBy("event_date", "team").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("user_id", F.lit(log2k))).alias("approx_unique_users")
    )


def approx_latency_quantiles(staged: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate p50, p90 and p99 of positive latencies per model (mergeable GK summaries)."""
    q = F.percentile_approx("latency_ms", [0.5, 0.9, 0.99], accuracy)
    return (
        staged.where(F.col("latency_ms") > 0)
        .groupBy("model")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
        .select("model", "n", *[F.col("_q")[i].alias(n) for i, n in enumerate(("p50", "p90", "p99"))])
    )


def _compress(counts: pd.Series, capacity: int) -> pd.Series:
    """Weighted Misra-Gries step: keep at most ``capacity`` counters, under-estimating each."""
    if len(counts) <= capacity:
        return counts
    cut = counts.nlargest(capacity + 1).iloc[-1]
    kept = counts - cut
    return kept[kept > 0]


def _heavy_hitter_sketch(capacity: int):
    def sketch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = pd.Series(dtype="float64")
        for pdf in batches:
            named = pdf[pdf["user_id"].notna()]
            batch = named.groupby("user_id")["cost_usd"].sum()
            counts = _compress(counts.add(batch, fill_value=0.0), capacity)
        yield pd.DataFrame(
            {"user_id": counts.index.astype(object), "est_cost_usd": counts.to_numpy()}
        )

    return sketch


def approx_top_spenders(
    staged: DataFrame, share: float = HEAVY_HITTER_SHARE, counters: int = HEAVY_HITTER_COUNTERS
) -> DataFrame:
    """Users whose spend is at least ``share`` of all spend, found with a mergeable sketch.

    Each task keeps a weighted Misra-Gries summary of at most ``counters`` users
    and emits it; summing the summaries under-estimates a user's cost by at most
    total / (counters + 1).  The exact total is one scalar aggregate.  Returning users whose estimate is at
    least three quarters of the share catches every user at or above the share
    and none below half of it.  Only the per-task summaries are shuffled.
    """
    total = staged.agg(usd_sum("cost_usd").alias("t")).first()["t"] or 0.0
    if total <= 0:
        return staged.sparkSession.createDataFrame([], "user_id string, est_cost_usd double")
    sketches = staged.select("user_id", "cost_usd").mapInPandas(
        _heavy_hitter_sketch(counters), "user_id string, est_cost_usd double"
    )
    merged = sketches.where(F.col("user_id").isNotNull()).groupBy("user_id").agg(
        F.sum("est_cost_usd").alias("est_cost_usd")
    )
    return merged.where(F.col("est_cost_usd") >= F.lit(total * 0.75 * share)).select("user_id", "est_cost_usd")


def sampled_cost_estimate(staged: DataFrame, fraction: float = 0.1, seed: int = 17) -> DataFrame:
    """Estimate daily team spend from a Bernoulli sample of events, scaled by 1 / fraction.

    ``est_cost_stderr`` is the Horvitz-Thompson standard error of the estimate.
    Sampling happens inside each scan task, before any shuffle.
    """
    p = float(fraction)
    sample = staged.sample(withReplacement=False, fraction=p, seed=seed)
    return sample.groupBy("event_date", "team").agg(
        F.count(F.lit(1)).alias("sampled_calls"),
        (F.count(F.lit(1)) / p).alias("est_calls"),
        (usd_sum("cost_usd") / p).alias("est_cost_usd"),
        F.sqrt(F.sum(F.col("cost_usd") * F.col("cost_usd")) * ((1 - p) / (p * p))).alias("est_cost_stderr"),
    )
