"""Team budgets and chargeback."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import epoch_day_date, normalize_dimension, safe_ratio, usd_sum
from .analytics import month_to_date_spend

#: Shares of a monthly budget that raise an alert when passed.
ALERT_LEVELS = (0.8, 1.0)
#: Staged team names that stand for nobody.
UNATTRIBUTED = ("", "unknown")


def budget_burn_alerts(staged: DataFrame, budgets: DataFrame, levels: Sequence[float] = ALERT_LEVELS) -> DataFrame:
    """The first day on which a team's month-to-date spend passes each level of its monthly budget.

    A team's budget is the sum of its lines for the month, under any spelling that staging
    folds together.  Teams and months without a budget raise no alert.
    """
    spend = month_to_date_spend(staged).withColumn("event_date", epoch_day_date(F.col("event_date")))
    spend = spend.withColumn("month", F.trunc("event_date", "month"))
    budget = budgets.groupBy(normalize_dimension("team").alias("team"), F.trunc("month", "month").alias("month")).agg(
        F.sum("budget_usd").cast("double").alias("budget_usd")
    )
    passed = (
        spend.join(budget, ["team", "month"])
        .withColumn("level", F.explode(F.array(*map(F.lit, levels))))
        .where(F.col("mtd_cost_usd") > F.col("level") * F.col("budget_usd"))
    )
    first = F.min(F.struct("event_date", "mtd_cost_usd", "budget_usd")).alias("first")
    return passed.groupBy("team", "month", "level").agg(first).select(
        "team", "month", "level", F.col("first.event_date").alias("alert_date"), "first.mtd_cost_usd", "first.budget_usd"
    )


def monthly_chargeback(staged: DataFrame) -> DataFrame:
    """Each team's own spend a month plus its share of the spend that no team is named for.

    The share follows the team's own spend.  It is NULL in a month in which no team
    has any.
    """
    month = F.trunc(epoch_day_date(F.col("event_date")), "month")
    per_team = staged.groupBy(month.alias("month"), "team").agg(F.count(F.lit(1)).alias("calls"), usd_sum("cost_usd").alias("direct_cost_usd"))
    named = F.col("team").isNotNull() & ~F.col("team").isin(*UNATTRIBUTED)
    whole = Window.partitionBy("month")
    cost = F.col("direct_cost_usd")
    shared = safe_ratio(F.col("_unnamed") * cost, F.col("_named"))
    return (
        per_team.withColumn("_named", usd_sum(F.when(named, cost), over=whole))
        .withColumn("_unnamed", F.coalesce(usd_sum(F.when(~named, cost), over=whole), F.lit(0.0)))
        .where(named)
        .select("month", "team", "calls", "direct_cost_usd", shared.alias("shared_cost_usd"), (cost + shared).alias("charge_usd"))
    )
