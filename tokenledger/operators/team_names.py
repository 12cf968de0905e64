"""Team names that are probably misspellings of another team's name."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.columns import usd_sum

#: Most characters that a misspelling differs in; and how many characters it has for each of them, at least.
MAX_DISTANCE, LENGTH_PER_CHANGE = 2, 4
#: How many times the calls of the misspelt name the right one has, at least.
CALLS_RATIO = 10
#: Names that stand for no team.
PLACEHOLDERS = ("", "unknown")


def _piece(name: Column, length: Column, part: Column, shift: Column | int = 0) -> Column:
    """One of the ``MAX_DISTANCE + 1`` parts into which a name of this ``length`` is cut, read from ``name`` ``shift`` characters on."""
    parts = MAX_DISTANCE + 1
    start, end = F.floor(part * length / parts), F.floor((part + 1) * length / parts)
    return F.when(start + shift >= 0, name.substr((start + shift + 1).cast("int"), (end - start).cast("int")))


def likely_misspelt_teams(staged: DataFrame) -> DataFrame:
    """Rare team names with the frequent name that each is close to, and the calls and cost booked on them.

    Two names that differ in up to two characters share one of three parts, perhaps a little
    shifted.  Names are joined on such parts, so not every name is compared with every
    other one, and only pairs that share a part have their distance computed.
    """
    teams = staged.where(F.col("team").isNotNull() & ~F.col("team").isin(*PLACEHOLDERS)).groupBy("team").agg(
        F.count(F.lit(1)).alias("calls"), usd_sum("cost_usd").alias("cost_usd")
    )
    each = lambda low, high: F.explode(F.sequence(F.lit(low), F.lit(high)))
    right = teams.select(F.col("team").alias("suggested_team"), F.col("calls").alias("suggested_calls"), F.length("team").alias("length"), each(0, MAX_DISTANCE).alias("part"))
    right = right.withColumn("piece", _piece(F.col("suggested_team"), F.col("length"), F.col("part")))
    rare = teams.where(F.length("team") >= LENGTH_PER_CHANGE).withColumn("longer", each(-MAX_DISTANCE, MAX_DISTANCE))
    rare = rare.withColumn("part", each(0, MAX_DISTANCE)).withColumn("shift", each(-MAX_DISTANCE, MAX_DISTANCE)).withColumn("length", F.length("team") + F.col("longer"))
    rare = rare.withColumn("piece", _piece(F.col("team"), F.col("length"), F.col("part"), F.col("shift"))).drop("longer", "shift").distinct()
    pairs = rare.join(right, ["length", "part", "piece"]).where(F.col("calls") * CALLS_RATIO <= F.col("suggested_calls"))
    pairs = pairs.withColumn("distance", F.levenshtein("team", "suggested_team"))
    pairs = pairs.where(F.col("distance").between(1, MAX_DISTANCE) & (F.col("distance") * LENGTH_PER_CHANGE <= F.length("team")))
    closest = F.min(F.struct("distance", -F.col("suggested_calls"), "suggested_team", "suggested_calls")).alias("best")
    return pairs.groupBy("team", "calls", "cost_usd").agg(closest).select(
        "team", "best.suggested_team", "best.distance", "calls", "cost_usd", "best.suggested_calls"
    )
