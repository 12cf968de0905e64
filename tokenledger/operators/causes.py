"""What stands behind cost anomalies, and which alerts past runs would have raised."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from ..functions.columns import epoch_seconds_to_hour, usd_sum
from ..sources.storage import materialize
from .marts import flag_anomalies, hourly_cost

CAUSE_COLUMNS = ("user_id", "feature", "provider")
PAIR = ("team", "model")


def _flagged(hourly: DataFrame, known: WindowSpec, k: float) -> DataFrame:
    """Each hour with whether it stands out among the hours of ``known``."""
    cost = F.col("hourly_cost_usd")
    return flag_anomalies(hourly.withColumns({"avg_hourly_cost": F.avg(cost).over(known), "stddev_hourly_cost": F.stddev_samp(cost).over(known)}), k)


def _slices(usage: DataFrame, *keys: str) -> DataFrame:
    """Exact cost per ``keys`` and slice: every choice of fixed ``CAUSE_COLUMNS``, named in ``fixed_columns``."""
    costs = usage.groupBy(*keys, *CAUSE_COLUMNS).agg(usd_sum("cost_usd").alias("cost_usd"))
    fixed = F.array_compact(F.array(*(F.when(F.col(f"fix_{c}"), F.lit(c)) for c in CAUSE_COLUMNS)))
    for c in CAUSE_COLUMNS:
        costs = costs.withColumn(f"fix_{c}", F.explode(F.array(F.lit(True), F.lit(False))))
    level = costs.withColumns({"fixed_columns": F.concat_ws(",", fixed), **{c: F.when(F.col(f"fix_{c}"), F.col(c)) for c in CAUSE_COLUMNS}})
    return level.groupBy(*keys, "fixed_columns", *CAUSE_COLUMNS).agg(usd_sum("cost_usd").alias("cost_usd"))


def _match(left: DataFrame, right: DataFrame, columns: tuple[str, ...], how: str) -> DataFrame:
    """``left`` joined to ``right`` on ``columns``, where NULL equals NULL; only ``left`` keeps their names."""
    right = right.withColumnsRenamed({c: f"_{c}" for c in columns})
    return left.join(right, reduce(and_, (F.col(c).eqNullSafe(F.col(f"_{c}")) for c in columns)), how)


def _wider(causes: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    """All slices that fix fewer columns than one of ``causes`` and agree with it."""
    fixes = F.split("fixed_columns", ",")
    rows = causes.where("fixed_columns != ''").select(*keys, "fixed_columns", *CAUSE_COLUMNS)
    for c in CAUSE_COLUMNS:
        keep = F.when(F.array_contains(fixes, c), F.array(F.lit(True), F.lit(False))).otherwise(F.array(F.lit(False)))
        rows = rows.withColumn(f"fix_{c}", F.explode(keep))
    kept = F.concat_ws(",", *(F.when(F.col(f"fix_{c}"), F.lit(c)) for c in CAUSE_COLUMNS))
    rows = rows.where(kept != F.col("fixed_columns"))
    return rows.select(*keys, kept.alias("fixed_columns"), *(F.when(F.col(f"fix_{c}"), F.col(c)).alias(c) for c in CAUSE_COLUMNS)).distinct()


def anomaly_causes(staged: DataFrame, min_share: float = 0.5, k: float = 2.0) -> DataFrame:
    """The users, features and vendors, or combinations of them, behind each anomalous hour.

    A slice's excess is its cost in the hour less its mean cost in the active hours of the
    team and model.  It is a cause if that is at least ``min_share`` of the whole excess and
    no narrower slice reaches as much.  Every anomaly has a cause, if only the one that fixes
    nothing.  Past costs are summed up only for slices that cost enough in the hour itself.
    """
    named = staged.where("team is not null and model is not null")
    usage = materialize(named.groupBy("event_hour", *PAIR, *CAUSE_COLUMNS).agg(usd_sum("cost_usd").alias("cost_usd")))
    hourly = usage.groupBy("event_hour", *PAIR).agg(usd_sum("cost_usd").alias("hourly_cost_usd"))
    active = Window.partitionBy(*PAIR)
    refunds = hourly_refunds(usage)
    anomalies = _flagged(hourly, active, k).withColumn("hours", F.count(F.lit(1)).over(active)).where("is_anomaly")
    anomalies = anomalies.join(refunds, [*PAIR], "left").select(
        "event_hour", *PAIR, "hours", (F.col("hourly_cost_usd") - F.col("avg_hourly_cost")).alias("whole_excess"), F.coalesce("refunds", F.lit(0.0)).alias("refunds")
    )
    anomalies = materialize(anomalies)
    in_hour = _slices(usage.join(anomalies, ["event_hour", *PAIR], "left_semi"), "event_hour", *PAIR).join(anomalies, ["event_hour", *PAIR])
    # Past costs lower the excess, but for refunds; the margin leaves room for rounding
    enough = F.col("cost_usd") + F.col("refunds") / F.col("hours") >= (min_share - 1e-6) * F.col("whole_excess")
    likely = materialize(in_hour.where(enough))
    slice_key = (*PAIR, "fixed_columns", *CAUSE_COLUMNS)
    past = _slices(usage.join(anomalies.select(*PAIR).distinct(), [*PAIR], "left_semi"), *PAIR).withColumnRenamed("cost_usd", "past_cost_usd")
    excess = F.col("cost_usd") - F.col("past_cost_usd") / F.col("hours")
    shares = _match(likely, past, slice_key, "inner").select("event_hour", *slice_key, (excess / F.col("whole_excess")).alias("share"))
    causes = materialize(shares.where(F.col("share") >= min_share))
    return _match(causes, _wider(causes, ("event_hour", *PAIR)), ("event_hour", *slice_key), "left_anti").select("event_hour", *slice_key, "share")


def hourly_refunds(usage: DataFrame) -> DataFrame:
    """Sum of negative costs per team and model, as a positive amount; pairs without any have no row."""
    return usage.where("cost_usd < 0").groupBy(*PAIR).agg((-usd_sum("cost_usd")).alias("refunds"))


def alert_replay(staged: DataFrame, k: float = 2.0) -> DataFrame:
    """Alerts that a run at every full hour would have raised for the hour before it.

    A run knows no later events, so each hour is compared with the hours up to and including
    itself.  ``still_anomaly`` tells whether the hour also stands out in all history.
    """
    hourly = hourly_cost(staged.where("team is not null and model is not null"))
    pair = Window.partitionBy(*PAIR)
    known = pair.orderBy("event_hour").rowsBetween(Window.unboundedPreceding, 0)
    later = _flagged(hourly, pair, k).select("event_hour", *PAIR, "hourly_cost_usd", F.col("is_anomaly").alias("still_anomaly"))
    next_hour = epoch_seconds_to_hour(F.unix_seconds("event_hour") + 3600)
    return _flagged(later, known, k).where("is_anomaly").select(next_hour.alias("run_at"), *PAIR, "hourly_cost_usd", "cost_ratio", "still_anomaly")
