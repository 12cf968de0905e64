"""Tables for cost dashboards: totals at every level, and what other models would cost."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.columns import safe_ratio, usd_sum
from .staging import stage_events

LEVELS = ("event_date", "team", "provider", "model")


def cost_subtotals(staged: DataFrame) -> DataFrame:
    """Calls, cost and distinct users for every choice of the four dimensions, from the grand total to all of them.

    ``grouped_by`` names the dimensions of a row's level, since a NULL may be a group of its
    own.  Events are summed up per user first, so that the sixteen levels are built from
    few rows.
    """
    usage = staged.groupBy(*LEVELS, "user_id").agg(F.count(F.lit(1)).alias("calls"), usd_sum("cost_usd").alias("cost_usd"))
    level = F.concat_ws(",", *(F.when(F.grouping(c) == 0, F.lit(c)) for c in LEVELS))
    totals = usage.cube(*LEVELS).agg(
        level.alias("grouped_by"), F.sum("calls").alias("calls"), usd_sum("cost_usd").alias("total_cost_usd"), F.count_distinct("user_id").alias("unique_users")
    )
    return totals.select("grouped_by", *LEVELS, "calls", "total_cost_usd", "unique_users")


def model_switch_costs(raw: DataFrame, prices: DataFrame) -> DataFrame:
    """What each team and feature would have paid for its tokens on every listed model.

    Only events with known tokens and cost are compared.  A ``cost_ratio`` below 1 means
    that the other model is cheaper; it is NULL where nothing was paid.  Events are summed up
    first, so the price list meets one row per team and feature.
    """
    known = raw.where("input_tokens is not null and output_tokens is not null and cost_usd is not null")
    used = stage_events(known).groupBy("team", "feature").agg(
        F.count(F.lit(1)).alias("calls"),
        usd_sum("cost_usd").alias("current_cost_usd"),
        F.sum(F.col("input_tokens").cast("long")).alias("input"),
        F.sum(F.col("output_tokens").cast("long")).alias("output"),
    )
    listed = prices.agg(F.collect_list(F.struct(F.col("model").alias("alternative_model"), "input_rate", "output_rate")).alias("listed"))
    offers = used.join(F.broadcast(listed)).select("*", F.inline("listed"))
    cost = (F.col("input") * F.col("input_rate").cast("decimal(16,5)") + F.col("output") * F.col("output_rate").cast("decimal(16,5)")).cast("double") / 1000
    offers = offers.withColumn("alternative_cost_usd", cost)
    ratio = safe_ratio(F.col("alternative_cost_usd"), F.col("current_cost_usd"))
    return offers.select("team", "feature", "alternative_model", "calls", "current_cost_usd", "alternative_cost_usd", ratio.alias("cost_ratio"))
