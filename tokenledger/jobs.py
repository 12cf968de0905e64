"""Job entry points: each reads the source tables from a folder and runs one job.

Every function takes ``(spark, tables_dir)``, where ``tables_dir`` holds the
source tables as ``<table>.parquet``, and returns the job's result DataFrame.
Parameters keep the defaults documented on the operators.
"""

from __future__ import annotations

import os
from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .ml import models
from .operators import analytics, approx, budgets, causes, dashboard, marts, messages, metering, past_prices, pricing, quality, reach, reports, staging, team_names
from .operators.reports import DEFAULT_AS_OF, DEFAULT_LOOKBACK
from .plans import archive, check_runs, erasure, hourly_run, publish, refresh, upsert
from .schemas import CALL_LOG_SCHEMA, RAW_EVENTS_SCHEMA, TIMED_EVENT_SCHEMA
from .sources import jdbc
from .sources import messages as codec
from .sources.storage import materialize, run_dir
from .sources.tables import read_call_log, read_messages, read_prices, read_raw_events, read_table
from .streaming import corrections, ingest, late, windows
from .streaming import jobs as stream_jobs
from .streaming.tables import read_inserted, read_latest


def _staged(spark: SparkSession, tables_dir: str) -> DataFrame:
    return staging.stage_events(read_raw_events(spark, tables_dir))


# --- staging and marts -------------------------------------------------------------


def staged_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw events cleaned for analysis: timed rows, folded dimensions, zero-filled measures, UTC buckets."""
    return _staged(spark, tables_dir)


def dimension_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw spellings of each dimension that staging folds into one value, with their row counts."""
    return staging.dimension_variants(read_raw_events(spark, tables_dir))


def daily_team_cost(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily spend mart per day, team, model and vendor."""
    return marts.daily_team_cost(_staged(spark, tables_dir))


def model_efficiency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Totals, cost per 1,000 output tokens, throughput and team adoption per model and vendor."""
    return marts.model_efficiency(_staged(spark, tables_dir))


def hourly_cost(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Calls, cost and mean latency per active hour, team and model."""
    return marts.hourly_cost(_staged(spark, tables_dir))


def cost_baseline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean, sample standard deviation and maximum of hourly cost per team and model."""
    return marts.cost_baseline(marts.hourly_cost(_staged(spark, tables_dir)))


def cost_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every active team-model hour against its all-history baseline, flagged above mean + 2 sd."""
    return marts.cost_anomalies(_staged(spark, tables_dir))


def anomaly_causes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The users, features and vendors behind each anomalous hour."""
    return causes.anomaly_causes(_staged(spark, tables_dir))


def alert_replay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Alerts that hourly runs would have raised, and whether all history still supports them."""
    return causes.alert_replay(_staged(spark, tables_dir))


def latency_band_cost(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Calls and spend on fast, middling and slow calls per model and vendor."""
    return marts.latency_band_cost(_staged(spark, tables_dir))


def distinct_reach(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Active days and distinct users, features and models per team."""
    return marts.distinct_reach(_staged(spark, tables_dir))


def cost_subtotals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every total and subtotal of calls, cost and users by day, team, vendor and model."""
    return dashboard.cost_subtotals(_staged(spark, tables_dir))


def model_switch_costs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each team and feature's cost as billed, and as it would be on every listed model."""
    return dashboard.model_switch_costs(read_raw_events(spark, tables_dir), read_prices(spark, tables_dir))


def likely_misspelt_teams(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Team names that are probably misspellings of another one, with the calls and cost booked on them."""
    return team_names.likely_misspelt_teams(_staged(spark, tables_dir))


def rolling_reach(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct users per team over the last 1, 7 and 28 days, for every day, from a stored daily summary."""
    folder = os.path.join(run_dir(spark, "reach"), "daily_users")
    reach.daily_users(_staged(spark, tables_dir)).write.parquet(folder)
    return reach.rolling_reach(spark.read.parquet(folder))


# --- reports -----------------------------------------------------------------------


def recent_anomalies(
    spark: SparkSession, tables_dir: str, as_of: datetime = DEFAULT_AS_OF, lookback: timedelta = DEFAULT_LOOKBACK
) -> DataFrame:
    """Flagged anomaly hours at or after ``lookback`` before ``as_of``, highest ratio first."""
    return reports.recent_anomalies(marts.cost_anomalies(_staged(spark, tables_dir), ordered=False), as_of, lookback)


def alert_count(
    spark: SparkSession, tables_dir: str, as_of: datetime = DEFAULT_AS_OF, lookback: timedelta = DEFAULT_LOOKBACK
) -> DataFrame:
    """Number of rows the recent-anomaly alert list returns."""
    return reports.alert_count(recent_anomalies(spark, tables_dir, as_of, lookback))


def team_cost_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-team totals re-aggregated from the daily mart, costliest first."""
    return reports.team_cost_report(marts.daily_team_cost(_staged(spark, tables_dir), ordered=False))


def report_total(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Grand total of the team report's rounded costs."""
    daily = marts.daily_team_cost(_staged(spark, tables_dir), ordered=False)
    return reports.report_total(reports.team_cost_report(daily, ordered=False))


# --- pricing -----------------------------------------------------------------------


def price_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The validated price list with each model's vendor."""
    return pricing.price_catalog(read_prices(spark, tables_dir))


def priced_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact price of each raw event's tokens, with fallback rates for unlisted models."""
    return pricing.priced_usage(read_raw_events(spark, tables_dir), read_prices(spark, tables_dir))


def cost_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw events whose recorded cost differs from the current price of their tokens."""
    return pricing.cost_audit(read_raw_events(spark, tables_dir), read_prices(spark, tables_dir))


def price_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Periods in which one price explains all recorded costs of a model."""
    return past_prices.price_history(read_raw_events(spark, tables_dir))


def provider_classification(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw model name with its vendor by prefix and its row count."""
    return pricing.provider_classification(read_raw_events(spark, tables_dir))


def fallback_repricing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unlisted models' spend at fallback rates versus their canonical model's rates."""
    return pricing.fallback_repricing(read_raw_events(spark, tables_dir), read_prices(spark, tables_dir))


def unpriced_model_spend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spend on models missing from the price list, with a case-or-padding hint."""
    return pricing.unpriced_model_spend(read_raw_events(spark, tables_dir), read_prices(spark, tables_dir))


# --- quality -----------------------------------------------------------------------


def null_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw rows failing the not-null checks on id, team and cost, one row per failed check."""
    return quality.null_violations(read_raw_events(spark, tables_dir))


def duplicate_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Request ids held by more than one raw row, with their counts."""
    return quality.duplicate_keys(read_raw_events(spark, tables_dir))


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twelve declared not-null and uniqueness checks with failure counts."""
    raw = read_raw_events(spark, tables_dir)
    staged = staging.stage_events(raw)
    return quality.quality_verdicts(raw, staged, marts.daily_team_cost(staged, ordered=False))


def duplicate_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of raw rows equal in everything but id (sink replays)."""
    return quality.duplicate_requests(read_raw_events(spark, tables_dir))


def dedup_raw_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw events with sink replays removed, keeping the smallest id."""
    return quality.dedup_raw_events(read_raw_events(spark, tables_dir))


def cost_totals_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged, daily, hourly and per-model totals side by side, with a balance flag."""
    return quality.cost_totals_reconciliation(_staged(spark, tables_dir))


# --- event topic messages ------------------------------------------------------------


def decode_event_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Topic messages decoded into typed event fields and event time."""
    return codec.decode_events(read_messages(spark, tables_dir))


def encode_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode every raw event and publish the messages, keyless, to a topic folder."""
    encoded = codec.encode_events(read_raw_events(spark, tables_dir))
    codec.publish_messages(encoded, path=os.path.join(run_dir(spark, "encode_events"), "topic"))
    return encoded


def event_json_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw event encoded as a topic message and decoded back; equal to the input."""
    encoded = codec.encode_events(read_raw_events(spark, tables_dir))
    decoded = codec.decode_events(encoded, keep=("id",))
    return decoded.drop("event_at")


def late_arrival_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How late timed messages reach the topic, in delay buckets."""
    return messages.late_arrival_profile(read_messages(spark, tables_dir))


def schema_violation_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per field: JSON-object messages missing it, holding null or holding a mistyped value."""
    return messages.schema_violation_counts(read_messages(spark, tables_dir))


def quarantine_bad_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write good messages to a raw table and bad ones to a quarantine table; return the bad ones."""
    _, bad = messages.quarantine_messages(
        read_messages(spark, tables_dir), os.path.join(run_dir(spark, "quarantine"), "messages")
    )
    return bad


# --- gateway call log --------------------------------------------------------------


def successful_calls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Logged calls answered with a 2xx status."""
    return metering.successful_calls(read_call_log(spark, tables_dir)).select("call_id", "status_code")


def call_attribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Team, user and feature of each logged call from its headers."""
    return metering.distinct_calls(metering.attribute_calls(read_call_log(spark, tables_dir)))


def model_resolution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requested, resolved and billed model of each logged call."""
    calls = read_call_log(spark, tables_dir)
    resolved = metering.resolve_models(calls, read_prices(spark, tables_dir))
    return metering.distinct_calls(resolved.select("call_id", "requested_model", "resolved_model", "billed_model"))


def usage_extraction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token usage and reply id of each successful call with a JSON-object reply."""
    calls = read_call_log(spark, tables_dir)
    ok = calls.where(metering.is_success(F.col("status_code")) & metering.parses_as_object())
    return metering.distinct_calls(metering.with_parsed_bodies(ok).select("call_id", *metering.usage_columns()))


def call_timing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Completion time and upstream latency of each successful call."""
    calls = metering.successful_calls(read_call_log(spark, tables_dir))
    return metering.distinct_calls(calls.select("call_id", *metering.timing_columns()))


def meter_call_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Meter the call log, append the events to a raw event table and publish them as messages."""
    events = metering.meter_calls(read_call_log(spark, tables_dir), read_prices(spark, tables_dir))
    out = run_dir(spark, "meter_call_log")
    table = os.path.join(out, "inference_events")
    events.write.mode("append").parquet(table)
    stored = spark.read.parquet(table)
    codec.publish_messages(codec.encode_events(stored, key=None), path=os.path.join(out, "topic"))
    return stored


def call_error_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily HTTP-error and transport-failure rates per team."""
    return metering.call_error_rates(read_call_log(spark, tables_dir))


def billed_vs_requested_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Successful calls per resolved and billed model pair, with overrides marked."""
    return metering.billed_vs_requested_model(read_call_log(spark, tables_dir), read_prices(spark, tables_dir))


# --- analytics -----------------------------------------------------------------------


def provider_daily_cost(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily spend, tokens and team count per vendor."""
    return analytics.provider_daily_cost(_staged(spark, tables_dir))


def feature_cost_breakdown(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cost, calls, latency and share of team spend per team and feature."""
    return analytics.feature_cost_breakdown(_staged(spark, tables_dir))


def top_users_by_cost(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five costliest users of each team."""
    return analytics.top_users_by_cost(_staged(spark, tables_dir))


def team_spend_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each team's share and dense rank of each day's spend."""
    return analytics.team_spend_share(_staged(spark, tables_dir))


def daily_cost_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Day-over-day cost change per team over a continuous calendar."""
    return analytics.daily_cost_change(_staged(spark, tables_dir))


def weekly_team_cost(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spend per team and ISO week with week-over-week change."""
    return analytics.weekly_team_cost(_staged(spark, tables_dir))


def latency_slo_breaches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily calls per model slower than a latency objective."""
    return analytics.latency_slo_breaches(_staged(spark, tables_dir))


def month_to_date_spend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running month-to-date spend per team for each active day."""
    return analytics.month_to_date_spend(_staged(spark, tables_dir))


def hourly_usage_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Calls and cost by day of week and hour of day."""
    return analytics.hourly_usage_profile(_staged(spark, tables_dir))


def exact_latency_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact nearest-rank p50, p90 and p99 latency per model."""
    return analytics.exact_latency_percentiles(_staged(spark, tables_dir))


def user_activity_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-user sessions split by more than 30 idle minutes."""
    return analytics.user_activity_sessions(_staged(spark, tables_dir))


def team_provider_pivot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Team spend split into one column per vendor."""
    return analytics.team_provider_pivot(_staged(spark, tables_dir))


def trailing_cost_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly cost flagged against the previous week's active hours only."""
    return analytics.trailing_cost_anomalies(_staged(spark, tables_dir))


def sigma_clipped_baseline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Robust hourly baseline per team and model by iterative 3-sigma clipping."""
    return analytics.sigma_clipped_baseline(_staged(spark, tables_dir))


def latency_token_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Least-squares fixed overhead and milliseconds per output token per model."""
    return analytics.latency_token_fit(_staged(spark, tables_dir))


def minute_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-minute cost windows by raw team and model over the raw table."""
    return windows.minute_windows(read_raw_events(spark, tables_dir))


def budget_burn_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Day on which a team's month-to-date spend passes 80% and 100% of its budget."""
    return budgets.budget_burn_alerts(_staged(spark, tables_dir), read_table(spark, tables_dir, "budgets"))


def monthly_chargeback(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly charge per team: own spend plus a share of unattributed spend, sink replays removed."""
    return budgets.monthly_chargeback(staging.stage_events(quality.dedup_raw_events(read_raw_events(spark, tables_dir))))


# --- approximate -------------------------------------------------------------------


def approx_daily_unique_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct users per day and team (HyperLogLog++)."""
    return approx.approx_daily_unique_users(_staged(spark, tables_dir))


def approx_latency_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate latency quantiles per model with a bounded rank error."""
    return approx.approx_latency_quantiles(_staged(spark, tables_dir))


def approx_top_spenders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users with at least 1% of all spend, found with a mergeable sketch."""
    return approx.approx_top_spenders(_staged(spark, tables_dir))


def sampled_cost_estimate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily team spend estimated from a 10% sample of events, with its standard error."""
    return approx.sampled_cost_estimate(_staged(spark, tables_dir))


# --- streaming -------------------------------------------------------------------
#
# Each job runs its stream over everything the source holds (``availableNow``),
# waits for it to finish and returns the table it wrote.


def _messages_path(tables_dir: str) -> str:
    return os.path.join(tables_dir, "event_messages.parquet")


def _decoded_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    return codec.decode_events(ingest.read_message_stream(spark, _messages_path(tables_dir)))


def _ingest(spark: SparkSession, tables_dir: str) -> ingest.IngestPaths:
    paths = ingest.IngestPaths(run_dir(spark, "ingest"))
    ingest.await_all(ingest.start_ingest(spark, _messages_path(tables_dir), paths, trigger=None))
    return paths


def stream_raw_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw event table written by streaming every message from the topic."""
    return spark.read.parquet(_ingest(spark, tables_dir).raw_table).select(*ingest.RAW_COLUMNS)


def stream_minute_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The minute-window table written by the watermarked stream."""
    return spark.read.parquet(_ingest(spark, tables_dir).window_table).select(*windows.WINDOW_COLUMNS)


def stream_late_data(spark: SparkSession, tables_dir: str, runs: int = 8) -> DataFrame:
    """Messages that reached the raw event table but came too late for their minute window.

    Replays the captured topic in order of arrival: each of ``runs`` parts is added to
    the topic and then ingested, as by a job that is started from time to time.
    """
    root = run_dir(spark, "late")
    topic, paths = os.path.join(root, "topic"), ingest.IngestPaths(os.path.join(root, "ingest"))
    for part in late.arrival_slices(read_messages(spark, tables_dir), runs):
        part.write.mode("append").parquet(topic)
        ingest.await_all(ingest.start_ingest(spark, topic, paths, trigger=None, raw_columns=("msg_ts", *ingest.RAW_COLUMNS)))
    return late.late_rows(spark.read.parquet(paths.raw_table), spark.read.parquet(paths.window_table))


def stream_window_corrections(spark: SparkSession, tables_dir: str, batches: int = 4) -> DataFrame:
    """Published minute windows with the corrections that late events gave.

    Replays the captured topic in order of arrival, one part for each micro-batch.
    """
    root = run_dir(spark, "corrections")
    topic, tables = os.path.join(root, "topic"), os.path.join(root, "windows")
    for part in late.arrival_slices(read_messages(spark, tables_dir), batches):
        part.write.mode("append").parquet(topic)
        decoded = codec.decode_events(ingest.read_message_stream(spark, topic))
        ingest.await_all([corrections.start_corrected_windows(decoded, tables, os.path.join(root, "_checkpoint"), trigger=None)])
    return corrections.read_corrected(spark, tables)


def stream_dedup_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One decoded event per distinct message, producer retries dropped in the stream."""
    root = run_dir(spark, "stream_dedup")
    out = os.path.join(root, "events")
    msgs = ingest.read_message_stream(spark, _messages_path(tables_dir))
    ingest.await_all([stream_jobs.start_dedup_events(msgs, out, os.path.join(root, "_checkpoint"), trigger=None)])
    return read_inserted(spark, out, TIMED_EVENT_SCHEMA)


def stream_running_team_cost(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running calls and cost per raw team, upserted by the stream."""
    root = run_dir(spark, "running_team_cost")
    table = os.path.join(root, "totals")
    q = stream_jobs.start_running_team_cost(
        _decoded_stream(spark, tables_dir), table, os.path.join(root, "_checkpoint"), trigger=None
    )
    ingest.await_all([q])
    return read_latest(spark, table, stream_jobs.RUNNING_TEAM_SCHEMA)


def stream_hourly_cost_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly team-model cost kept current by the stream, late rows included."""
    root = run_dir(spark, "hourly_upsert")
    table = os.path.join(root, "hourly")
    q = stream_jobs.start_hourly_cost_upsert(
        _decoded_stream(spark, tables_dir), table, os.path.join(root, "_checkpoint"), trigger=None
    )
    ingest.await_all([q])
    return stream_jobs.read_hourly_cost_table(spark, table)


def stream_sliding_cost(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five-minute cost per team sliding every minute, from the stream."""
    root = run_dir(spark, "sliding_cost")
    out = os.path.join(root, "windows")
    q = stream_jobs.start_sliding_cost(_decoded_stream(spark, tables_dir), out, os.path.join(root, "_checkpoint"), trigger=None)
    ingest.await_all([q])
    return spark.read.parquet(out)


def stream_user_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten-minute-gap sessions per user, from the stream."""
    root = run_dir(spark, "user_sessions")
    out = os.path.join(root, "sessions")
    q = stream_jobs.start_user_sessions(_decoded_stream(spark, tables_dir), out, os.path.join(root, "_checkpoint"), trigger=None)
    ingest.await_all([q])
    return spark.read.parquet(out)


def stream_anomaly_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Finished hours of the event stream that cost far more than their team and model's stored baseline."""
    root = run_dir(spark, "anomaly_alerts")
    out = os.path.join(root, "alerts")
    baseline = materialize(cost_baseline(spark, tables_dir))
    q = stream_jobs.start_anomaly_alerts(_decoded_stream(spark, tables_dir), baseline, out, os.path.join(root, "_checkpoint"), trigger=None)
    ingest.await_all([q])
    return spark.read.parquet(out)


def stream_meter_calls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Call log metered continuously as a stream, each call once."""
    root = run_dir(spark, "stream_meter")
    out = os.path.join(root, "inference_events")
    calls = ingest.read_file_stream(spark, os.path.join(tables_dir, "call_log.parquet"), CALL_LOG_SCHEMA)
    q = stream_jobs.start_meter_calls(
        calls, read_prices(spark, tables_dir), out, os.path.join(root, "_checkpoint"), trigger=None
    )
    ingest.await_all([q])
    return read_inserted(spark, out, meter_call_log(spark, tables_dir).schema)


# --- storage, publishing and refresh -------------------------------------------------


def publish_views(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Registers the staging view and the three marts under stable names; row count per name."""
    staged = _staged(spark, tables_dir)
    names = publish.publish(
        {
            "staged": staged,
            "daily": marts.daily_team_cost(staged),
            "efficiency": marts.model_efficiency(staged),
            "anomalies": marts.cost_anomalies(staged),
        }
    )
    return publish.published_row_counts(spark, names)


def _report(spark: SparkSession, result: refresh.RefreshResult) -> DataFrame:
    if result.report is not None:
        return result.report
    return spark.createDataFrame([], "team string, total_calls bigint, total_cost_usd double, avg_latency_ms double")


def hourly_refresh(
    spark: SparkSession, tables_dir: str, as_of: datetime = DEFAULT_AS_OF, lookback: timedelta = DEFAULT_LOOKBACK
) -> DataFrame:
    """The team cost report of a refresh, or no rows when a check fails."""
    return _report(spark, refresh.hourly_refresh(read_raw_events(spark, tables_dir), run_dir(spark, "refresh"), as_of, lookback))


def call_log_to_report(
    spark: SparkSession, tables_dir: str, as_of: datetime = DEFAULT_AS_OF, lookback: timedelta = DEFAULT_LOOKBACK
) -> DataFrame:
    """The team cost report of a whole run from the call log, or no rows when a check fails."""
    calls, prices = read_call_log(spark, tables_dir), read_prices(spark, tables_dir)
    return _report(spark, hourly_run.run_from_calls(calls, prices, run_dir(spark, "hourly_run"), as_of, lookback))


def refresh_outcome(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The refresh's twelve check verdicts and whether it would release the report."""
    return refresh.refresh_outcome(read_raw_events(spark, tables_dir))


def export_raw_events_jdbc(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append the raw events to an embedded Derby table and read them back in 8 id ranges."""
    folder = run_dir(spark, "jdbc")
    spark.sparkContext._jvm.System.setProperty("derby.stream.error.file", os.path.join(folder, "derby.log"))
    url = "jdbc:derby:" + os.path.join(folder, "db") + ";create=true"
    props = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}
    jdbc.append_jdbc(read_raw_events(spark, tables_dir), url, "inference_events", props)
    back = jdbc.read_jdbc_ranges(spark, url, "inference_events", "id", 8, props)
    return jdbc.cast_like(back, RAW_EVENTS_SCHEMA)


def raw_events_archive_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes the raw events in one folder per UTC day; rows per folder, read back."""
    path = os.path.join(run_dir(spark, "archive"), "inference_events")
    return archive.archive_by_day(read_raw_events(spark, tables_dir), path)


def erase_user_events(spark: SparkSession, tables_dir: str, users: Sequence[str] = ("svc-eval-runner",)) -> DataFrame:
    """Archives the raw events by day and erases the listed users; rows erased and kept per day that held any."""
    folder = run_dir(spark, "erasure")
    events = os.path.join(folder, "inference_events")
    archive.archive_by_day(read_raw_events(spark, tables_dir), events)
    return erasure.erase_users(spark, events, users, os.path.join(folder, "request"))


def check_run_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twelve checks as run on every day, stored, each with the day since which it fails."""
    folder = os.path.join(run_dir(spark, "checks"), "runs")
    check_runs.store_runs(check_runs.daily_runs(read_raw_events(spark, tables_dir)), folder)
    return check_runs.run_history(spark, folder)


def daily_mart_upsert(spark: SparkSession, tables_dir: str, increments: int = 3) -> DataFrame:
    """Build the stored daily mart by merging the raw table in ``increments`` ascending id ranges."""
    raw = read_raw_events(spark, tables_dir)
    store = upsert.DailyMartStore(spark, run_dir(spark, "daily_upsert"))
    for cut in upsert.id_cut_points(raw, increments):
        store.merge(raw, cut)
    return store.read().select(*marts.daily_team_cost(_staged(spark, tables_dir), ordered=False).columns)


# --- models ------------------------------------------------------------------------


def user_usage_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users grouped into usage profiles by k-means."""
    return models.user_usage_clusters(_staged(spark, tables_dir))


def hourly_cost_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Next day's hourly cost per team and model from the last week's profile."""
    return models.hourly_cost_forecast(_staged(spark, tables_dir))


def cost_anomaly_scoring(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Team-model hours scored against a learned model of normal hourly cost."""
    return models.cost_anomaly_scoring(_staged(spark, tables_dir))
