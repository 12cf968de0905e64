"""Exact numbers of users over any period, from one small summary per team and day.

The summary holds the users of a day as bitmaps.  Bitmaps of several days can be merged
without counting anyone twice, so no period needs the events again.  Users are numbered
within their team, side by side, which keeps the bitmaps few.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sources.storage import materialize

PERIODS = (1, 7, 28)


def daily_users(staged: DataFrame) -> DataFrame:
    """``team``, ``event_date``, ``bucket`` and ``users``, a bitmap; days without a known user have a row without one."""
    seen = materialize(staged.select("team", "user_id", "event_date").distinct())
    pairs = seen.where("user_id is not null").select("team", "user_id").distinct()
    numbered = materialize(pairs.repartitionByRange("team", "user_id").sortWithinPartitions("team", "user_id").withColumn("number", F.monotonically_increasing_id()))
    same = seen["team"].eqNullSafe(numbered["team"]) & (seen["user_id"] == numbered["user_id"])
    days = seen.join(numbered, same, "left").select(seen["team"], "event_date", F.bitmap_bucket_number("number").alias("bucket"), F.bitmap_bit_position("number").alias("bit"))
    return days.groupBy("team", "event_date", "bucket").agg(F.bitmap_construct_agg("bit").alias("users"))


def rolling_reach(summary: DataFrame, periods: Sequence[int] = PERIODS) -> DataFrame:
    """Distinct users of every team in the ``periods`` (days) that end on each day, as columns ``users_7d`` and so on.

    ``summary`` is the result of :func:`daily_users`, best stored.  Days run from a team's first
    one to the last of all teams, with 0 where there was no user.
    """
    last = summary.agg(F.max("event_date").alias("last"))
    day = F.expr("INTERVAL 1 DAY")
    calendar = summary.groupBy("team").agg(F.min("event_date").alias("first")).join(F.broadcast(last))
    calendar = calendar.select("team", F.explode(F.sequence("first", "last", day)).alias("event_date"))
    ahead = summary.withColumn("ahead", F.explode(F.sequence(F.lit(0), F.lit(max(periods) - 1))))
    ahead = ahead.withColumn("event_date", F.timestamp_seconds(F.unix_seconds("event_date") + F.col("ahead") * 86400))
    merged = ahead.groupBy("team", "event_date", "bucket").agg(
        *(F.bitmap_or_agg(F.when(F.col("ahead") < n, F.col("users")).otherwise(F.lit(b""))).alias(f"users_{n}d") for n in periods)
    )
    counts = merged.groupBy("team", "event_date").agg(*(F.sum(F.bitmap_count(f"users_{n}d")).alias(f"users_{n}d") for n in periods))
    same = calendar["team"].eqNullSafe(counts["team"]) & (calendar["event_date"] == counts["event_date"])
    found = (F.coalesce(counts[f"users_{n}d"], F.lit(0)).alias(f"users_{n}d") for n in periods)
    return calendar.join(counts, same, "left").select(calendar["team"], calendar["event_date"], *found)
