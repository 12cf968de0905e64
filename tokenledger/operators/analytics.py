"""Further cost analytics over the staged events.

Window functions here are always partitioned so that one partition's size is
bounded by time (days, hours, seconds of history) or by a small dimension, never
by the number of events: a service account or team holding a third of all rows
still yields small window partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import SECONDS_PER_DAY, SECONDS_PER_HOUR, epoch_day_date, usd_sum
from .marts import hourly_cost

#: Width of a latency band, within which exact percentiles sort values.
BAND_MS = 100

#: Vendors that get their own column in the team pivot, in column order.
PIVOT_PROVIDERS = ("openai", "anthropic", "xai", "groq")


def provider_daily_cost(staged: DataFrame) -> DataFrame:
    """Daily spend, token volume and number of teams per vendor."""
    return staged.groupBy("event_date", "provider").agg(
        F.count(F.lit(1)).alias("calls"),
        usd_sum("cost_usd").alias("total_cost_usd"),
        F.sum(F.col("input_tokens").cast("long")).alias("total_input_tokens"),
        F.sum(F.col("output_tokens").cast("long")).alias("total_output_tokens"),
        F.count_distinct("team").alias("unique_teams"),
    )


def feature_cost_breakdown(staged: DataFrame) -> DataFrame:
    """Cost, calls, latency and share of the team's total per team and feature.

    The share divides by the team total with a window over the per-feature
    aggregate, whose partitions hold one row per feature of a team.
    """
    per_feature = staged.groupBy("team", "feature").agg(
        F.count(F.lit(1)).alias("calls"),
        usd_sum("cost_usd").alias("total_cost_usd"),
        F.avg("latency_ms").alias("avg_latency_ms"),
    )
    team_total = usd_sum("total_cost_usd", over=Window.partitionBy("team"))
    return per_feature.withColumn(
        "share_of_team_cost", F.when(team_total != 0, F.col("total_cost_usd") / team_total)
    )


def top_users_by_cost(staged: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` costliest users of each team, ties broken by user id, NULL user last.

    The ``row_number() <= k`` filter lets Spark insert a map-side group limit
    before the exchange, so each task sends at most ``k`` users per team.
    """
    per_user = staged.groupBy("team", "user_id").agg(
        usd_sum("cost_usd").alias("total_cost_usd"), F.count(F.lit(1)).alias("calls")
    )
    order = Window.partitionBy("team").orderBy(F.desc_nulls_last("total_cost_usd"), F.asc_nulls_last("user_id"))
    return (
        per_user.withColumn("user_rank", F.row_number().over(order))
        .where(F.col("user_rank") <= k)
        .select("team", "user_rank", "user_id", "total_cost_usd", "calls")
    )


def team_spend_share(staged: DataFrame) -> DataFrame:
    """Each team's share of each day's spend and its dense rank that day."""
    per_team = staged.groupBy("event_date", "team").agg(usd_sum("cost_usd").alias("cost_usd"))
    day = Window.partitionBy("event_date")
    day_total = usd_sum("cost_usd", over=day)
    return per_team.select(
        "event_date",
        "team",
        "cost_usd",
        F.when(day_total != 0, F.col("cost_usd") / day_total).alias("day_share"),
        F.dense_rank().over(day.orderBy(F.desc("cost_usd"))).cast("int").alias("rank_in_day"),
    )


def daily_cost_change(staged: DataFrame) -> DataFrame:
    """Day-over-day cost change per team over a continuous calendar; idle days cost 0.

    The calendar is generated per team from its first to last active day with
    ``sequence`` on epoch seconds (time-zone independent), then left-joined to the
    daily totals.  The window partitions hold one row per calendar day.
    """
    named = staged.where(F.col("team").isNotNull())
    daily = named.groupBy("team", "event_date").agg(usd_sum("cost_usd").alias("cost_usd"))
    span = daily.groupBy("team").agg(
        F.unix_seconds(F.min("event_date")).alias("_first"), F.unix_seconds(F.max("event_date")).alias("_last")
    )
    calendar = span.select(
        "team",
        F.explode(F.sequence("_first", "_last", F.lit(SECONDS_PER_DAY).cast("long"))).alias("_day"),
    ).select("team", F.timestamp_seconds("_day").alias("event_date"))
    filled = calendar.join(daily, ["team", "event_date"], "left").select(
        "team", "event_date", F.coalesce("cost_usd", F.lit(0.0)).alias("cost_usd")
    )
    prev = F.lag("cost_usd").over(Window.partitionBy("team").orderBy("event_date"))
    return filled.withColumn("prev_cost_usd", prev).withColumn(
        "change_pct",
        F.when(
            F.col("prev_cost_usd") != 0,
            (F.col("cost_usd") - F.col("prev_cost_usd")) / F.col("prev_cost_usd") * 100,
        ),
    )


def weekly_team_cost(staged: DataFrame) -> DataFrame:
    """Spend per team and ISO week (Monday 00:00 UTC), with week-over-week change.

    ``prev_week_cost_usd`` is the team's spend in the calendar week before, 0 when
    it made no calls that week and NULL for its first active week.  The window
    partitions hold one row per active week of a team.
    """
    days = F.floor(F.unix_seconds("event_at") / SECONDS_PER_DAY)
    monday = (days - F.pmod(days + 3, F.lit(7))) * SECONDS_PER_DAY
    weekly = staged.groupBy("team", F.timestamp_seconds(monday).alias("week_start")).agg(
        F.count(F.lit(1)).alias("calls"), usd_sum("cost_usd").alias("cost_usd")
    )
    order = Window.partitionBy("team").orderBy("week_start")
    prev_week = F.lag("week_start").over(order)
    prev_cost = F.lag("cost_usd").over(order)
    adjacent = F.unix_seconds("week_start") - F.unix_seconds(prev_week) == 7 * SECONDS_PER_DAY
    prev = F.when(prev_week.isNull(), F.lit(None)).when(adjacent, prev_cost).otherwise(F.lit(0.0))
    return weekly.withColumn("prev_week_cost_usd", prev).withColumn(
        "change_pct",
        F.when(
            F.col("prev_week_cost_usd") != 0,
            (F.col("cost_usd") - F.col("prev_week_cost_usd")) / F.col("prev_week_cost_usd") * 100,
        ),
    )


#: Default latency objective for a chat completion, in milliseconds.
LATENCY_OBJECTIVE_MS = 10_000


def latency_slo_breaches(staged: DataFrame, objective_ms: float = LATENCY_OBJECTIVE_MS) -> DataFrame:
    """Daily calls per model and vendor slower than a latency objective, with their share and spend.

    Only calls with a recorded latency are judged (staged latency above 0); a
    breach is a latency strictly above ``objective_ms``.
    """
    lat = F.col("latency_ms")
    judged = staged.where(lat > 0)
    breach = lat > objective_ms
    return (
        judged.groupBy("event_date", "model", "provider")
        .agg(
            F.count(F.lit(1)).alias("calls"),
            F.count_if(breach).alias("breaches"),
            usd_sum(F.when(breach, F.col("cost_usd")).otherwise(F.lit(0.0))).alias("breach_cost_usd"),
            F.max(lat).alias("max_latency_ms"),
        )
        .withColumn("breach_share", (F.col("breaches") / F.col("calls")).cast("double"))
        .select("event_date", "model", "provider", "calls", "breaches", "breach_share", "breach_cost_usd", "max_latency_ms")
    )


def month_to_date_spend(staged: DataFrame) -> DataFrame:
    """Running month-to-date spend per team for each active day (UTC months)."""
    daily = staged.groupBy("team", "event_date").agg(usd_sum("cost_usd").alias("day_cost_usd"))
    month = F.trunc(epoch_day_date(F.col("event_date")), "month")
    running = Window.partitionBy("team", "_month").orderBy("event_date").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return (
        daily.withColumn("_month", month)
        .withColumn("mtd_cost_usd", usd_sum("day_cost_usd", over=running))
        .select("team", "event_date", "day_cost_usd", "mtd_cost_usd")
    )


def hourly_usage_profile(staged: DataFrame) -> DataFrame:
    """Calls and cost by ISO day of week (1 = Monday) and UTC hour of day."""
    secs = F.unix_seconds(F.col("event_at"))
    days = F.floor(secs / SECONDS_PER_DAY)
    day_of_week = (F.pmod(days + 3, F.lit(7)) + 1).cast("int")
    hour_of_day = F.pmod(F.floor(secs / SECONDS_PER_HOUR), F.lit(24)).cast("int")
    return (
        staged.groupBy(day_of_week.alias("day_of_week"), hour_of_day.alias("hour_of_day"))
        .agg(
            F.count(F.lit(1)).alias("calls"),
            usd_sum("cost_usd").alias("total_cost_usd"),
            F.count_distinct("event_date").alias("active_days"),
        )
        .withColumn("avg_calls_per_active_day", (F.col("calls") / F.col("active_days")).cast("double"))
    )


#: Percentiles as whole percents, so the nearest-rank test stays in integer arithmetic.
PERCENTILES = (("p50", 50), ("p90", 90), ("p99", 99))


def exact_latency_percentiles(staged: DataFrame) -> DataFrame:
    """Exact nearest-rank p50, p90 and p99 of positive latencies per model.

    Latencies are first counted per (model, value), then per (model, band of
    ``BAND_MS``).  Running counts over the bands tell how many calls lie below each, so
    values are only ever sorted within one band: no task sorts all values of a model.
    """
    values = (
        staged.where(F.col("latency_ms") > 0)
        .groupBy("model", F.floor(F.col("latency_ms") / BAND_MS).alias("_band"), "latency_ms")
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    by_model = Window.partitionBy("_model")
    below = by_model.orderBy("_at").rowsBetween(Window.unboundedPreceding, -1)
    bands = (
        values.groupBy(F.col("model").alias("_model"), F.col("_band").alias("_at"))
        .agg(F.sum("_n").alias("_size"))
        .select("_model", "_at", F.coalesce(F.sum("_size").over(below), F.lit(0)).alias("_below"), F.sum("_size").over(by_model).alias("_calls"))
    )
    in_band = Window.partitionBy("model", "_band").orderBy("latency_ms")
    ranked = values.join(bands, F.col("model").eqNullSafe(F.col("_model")) & (F.col("_band") == F.col("_at"))).select(
        "model", "latency_ms", "_calls", (F.col("_below") + F.sum("_n").over(in_band)).alias("_cum")
    )
    return ranked.groupBy("model").agg(
        F.first("_calls").alias("calls"),
        *[
            F.min(F.when(F.col("_cum") * 100 >= F.col("_calls") * pct, F.col("latency_ms"))).alias(name)
            for name, pct in PERCENTILES
        ],
    )


def user_activity_sessions(staged: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Sessions of each user's calls, split where calls are more than ``gap_minutes`` apart.

    Built for skew: each user's day is first cut into pieces at its own gaps, over one
    row per active second and feature.  Pieces are then joined across midnight, where
    one user has a few rows a day however many calls.
    """
    gap = gap_minutes * 60
    sec = F.unix_seconds("event_at")
    in_day = Window.partitionBy("user_id", "_day").orderBy("_sec")
    opens = F.when(F.col("_sec") - F.lag("_sec").over(in_day) > gap, F.col("_sec"))
    pieces = (
        staged.where(F.col("user_id").isNotNull())
        .groupBy("user_id", F.floor(sec / SECONDS_PER_DAY).alias("_day"), sec.alias("_sec"), "feature")
        .agg(F.count(F.lit(1)).alias("_n"), usd_sum("cost_usd").alias("_cost"))
        .withColumn("_opens", opens)
        .withColumn("_piece", F.max("_opens").over(in_day))
        .groupBy("user_id", "_day", "_piece")
        .agg(
            F.min("_sec").alias("_first"),
            F.max("_sec").alias("_last"),
            F.sum("_n").alias("_n"),
            usd_sum("_cost").alias("_cost"),
            F.collect_set("feature").alias("_features"),
        )
    )
    by_user = Window.partitionBy("user_id").orderBy("_first")
    before = F.lag("_last").over(by_user)
    starts = F.when(before.isNull() | (F.col("_first") - before > gap), F.col("_first"))
    return (
        pieces.withColumn("_starts", starts)
        .withColumn("_session", F.max("_starts").over(by_user))
        .groupBy("user_id", "_session")
        .agg(
            F.timestamp_seconds(F.max("_last")).alias("session_end"),
            F.sum("_n").alias("calls"),
            usd_sum("_cost").alias("cost_usd"),
            F.size(F.array_distinct(F.flatten(F.collect_set("_features")))).cast("long").alias("distinct_features"),
        )
        .select("user_id", F.timestamp_seconds("_session").alias("session_start"), "session_end", "calls", "cost_usd", "distinct_features")
    )


def team_provider_pivot(staged: DataFrame, providers=PIVOT_PROVIDERS) -> DataFrame:
    """One row per team with its spend split by vendor, in one conditional aggregate."""
    cost, prov = F.col("cost_usd"), F.col("provider")
    named = F.lit(False)
    cols = []
    for p in providers:
        cond = prov == F.lit(p)
        named = named | F.coalesce(cond, F.lit(False))
        cols.append(usd_sum(F.when(cond, cost).otherwise(F.lit(0.0))).alias(f"{p}_cost_usd"))
    cols.append(usd_sum(F.when(named, F.lit(0.0)).otherwise(cost)).alias("other_cost_usd"))
    cols.append(usd_sum("cost_usd").alias("total_cost_usd"))
    return staged.groupBy("team").agg(*cols)


def trailing_cost_anomalies(staged: DataFrame, k: float = 2.0, history_hours: int = 168, min_hours: int = 6) -> DataFrame:
    """Flag hourly team-model cost against the previous week's active hours only.

    The history is a range frame over the pair's earlier active hours, so a flag
    never changes when later data arrive.  Frames hold at most ``history_hours``
    rows.
    """
    hourly = hourly_cost(staged).where(F.col("team").isNotNull() & F.col("model").isNotNull())
    hourly = hourly.withColumn("_hs", F.unix_seconds("event_hour"))
    prior = Window.partitionBy("team", "model").orderBy("_hs").rangeBetween(-history_hours * SECONDS_PER_HOUR, -1)
    cost = F.col("hourly_cost_usd")
    out = hourly.select(
        "event_hour",
        "team",
        "model",
        "hourly_cost_usd",
        F.count(cost).over(prior).alias("prior_hours"),
        F.avg(cost).over(prior).alias("prior_avg"),
        F.stddev_samp(cost).over(prior).alias("prior_stddev"),
    )
    flag = (
        (F.col("prior_hours") >= min_hours)
        & (F.col("prior_stddev") > 0)
        & (cost > F.col("prior_avg") + F.lit(k) * F.col("prior_stddev"))
    )
    return out.withColumn("is_anomaly", F.coalesce(flag, F.lit(False)))


def _welford(xs: str) -> str:
    """One-pass count, mean and sum of squared deviations of an array (numerically stable)."""
    return (
        f"aggregate({xs}, named_struct('n', 0L, 'mean', 0D, 'm2', 0D), "
        "(a, x) -> named_struct('n', a.n + 1, 'mean', a.mean + (x - a.mean) / (a.n + 1), "
        "'m2', a.m2 + (x - a.mean) * (x - (a.mean + (x - a.mean) / (a.n + 1)))))"
    )


def _clip_passes(k: float) -> str:
    """Iterate clipping passes over the sorted array ``xs``; the state is how many values are kept.

    Each pass folds the kept prefix once (Welford) and binds the result with a
    one-element ``transform``, so the removal test reads it instead of
    recomputing it: a pass costs one scan of the kept values.
    """
    kept = "slice(xs, 1, st.kept)"
    new_kept = (
        f"CASE WHEN w.n > 1 AND w.m2 > 0 "
        f"THEN size(filter({kept}, x -> NOT (x > w.mean + {k} * sqrt(w.m2 / (w.n - 1))))) ELSE st.kept END"
    )
    step = (
        f"element_at(transform(array({_welford(kept)}), w -> "
        f"named_struct('kept', {new_kept}, 'prev', st.kept, 'rounds', st.rounds + 1)), 1)"
    )
    return (
        "aggregate(sequence(0, size(xs)), named_struct('kept', size(xs), 'prev', -1, 'rounds', 0), "
        f"(st, i) -> CASE WHEN st.prev = st.kept THEN st ELSE {step} END)"
    )


def sigma_clipped_baseline(staged: DataFrame, k: float = 3.0) -> DataFrame:
    """Robust hourly cost baseline per team and model by iterative k-sigma clipping.

    Each pass recomputes the mean and sample standard deviation of the kept hours
    and removes hours above mean + k x stddev, until a pass removes nothing.
    Only the highest costs are ever removed, so the kept hours are always the
    cheapest ones and the iteration's state is just how many sorted costs are
    kept.  The passes run JVM-side as higher-order functions over the pair's
    sorted hourly costs; a pair holds one value per active hour, so the array is
    bounded by the length of history, not by traffic.
    """
    hourly = hourly_cost(staged).where(F.col("team").isNotNull() & F.col("model").isNotNull())
    arrays = hourly.groupBy("team", "model").agg(F.sort_array(F.collect_list("hourly_cost_usd")).alias("xs"))
    state = arrays.select("team", "model", "xs", F.expr(_clip_passes(k)).alias("st"))
    final = state.select(
        "team",
        "model",
        F.col("st.kept").cast("long").alias("kept_hours"),
        (F.size("xs") - F.col("st.kept")).cast("long").alias("removed_hours"),
        F.col("st.rounds").cast("int").alias("rounds"),
        F.expr(_welford("slice(xs, 1, st.kept)")).alias("w"),
    )
    return final.select(
        "team",
        "model",
        "kept_hours",
        "removed_hours",
        "rounds",
        F.col("w.mean").alias("clipped_avg"),
        F.when(F.col("w.n") > 1, F.sqrt(F.col("w.m2") / (F.col("w.n") - 1))).alias("clipped_stddev"),
    )


def latency_token_fit(staged: DataFrame) -> DataFrame:
    """Least-squares line latency_ms = intercept_ms + ms_per_token x output_tokens per model.

    Uses Spark's streaming-stable regression aggregates; all three outputs are
    NULL when every output token count of a group is equal, and ``r2`` is NULL
    when every latency is equal.
    """
    rows = staged.where((F.col("output_tokens") > 0) & (F.col("latency_ms") > 0))
    y, x = F.col("latency_ms"), F.col("output_tokens").cast("double")
    fit = rows.groupBy("model").agg(
        F.count(F.lit(1)).alias("n"),
        F.regr_intercept(y, x).alias("intercept_ms"),
        F.regr_slope(y, x).alias("ms_per_token"),
        F.regr_r2(y, x).alias("_r2"),
        F.var_pop(x).alias("_vx"),
        F.var_pop(y).alias("_vy"),
    )
    flat_x = F.col("_vx") == 0
    return fit.select(
        "model",
        "n",
        F.when(~flat_x, F.col("intercept_ms")).alias("intercept_ms"),
        F.when(~flat_x, F.col("ms_per_token")).alias("ms_per_token"),
        F.when(~flat_x & (F.col("_vy") != 0), F.col("_r2")).alias("r2"),
    )


