"""Publishing, the gated refresh, archives, JDBC and incremental upkeep."""

import os
import tempfile
from datetime import datetime, timedelta, timezone

from pyspark.sql import functions as F

from tokenledger import jobs
from tokenledger.operators import marts, quality, reports, staging
from tokenledger.plans import archive, refresh, upsert
from tokenledger.sources.tables import read_raw_events

from .helpers import assert_same_rows


def _clean(raw):
    """Rows that pass all twelve checks: named, costed and timed."""
    return raw.where(F.col("team").isNotNull() & F.col("cost_usd").isNotNull() & F.col("model").isNotNull())


def test_failed_check_withholds_report_but_publishes_marts(spark, small_dir):
    raw = read_raw_events(spark, small_dir)
    result = refresh.hourly_refresh(raw, tempfile.mkdtemp(prefix="refresh-"))
    assert not result.passed
    assert result.report is None and result.alerts is None
    assert len(result.verdicts) == 12
    assert spark.sql("SELECT count(*) FROM fct_cost_by_team_daily").first()[0] > 0


def test_refresh_stores_its_verdicts(spark, small_dir):
    folder = tempfile.mkdtemp(prefix="refresh-")
    result = refresh.hourly_refresh(read_raw_events(spark, small_dir), folder)
    assert set(spark.read.parquet(os.path.join(folder, "check_verdicts")).collect()) == set(result.verdicts)


def test_staged_row_without_cost_fails_its_check(spark, small_dir):
    raw = _clean(read_raw_events(spark, small_dir))
    staged = staging.stage_events(raw)
    broken = staged.withColumn("cost_usd", F.when(F.col("id") != staged.first()["id"], F.col("cost_usd")))
    failed = quality.quality_verdicts(raw, broken, marts.daily_team_cost(staged)).where("failures > 0").collect()
    assert [(r.relation, r.column_name) for r in failed] == [("stg_inference_events", "cost_usd")]


def test_merge_after_a_stop_counts_nothing_twice(spark, odd_dir, monkeypatch):
    raw = read_raw_events(spark, odd_dir)
    store = upsert.DailyMartStore(spark, tempfile.mkdtemp(prefix="upsert-"))
    first, second, last = upsert.id_cut_points(raw, 3)
    store.merge(raw, first)
    with monkeypatch.context() as stopped:
        stopped.setattr(store, "_record", lambda upto: None)  # the job ends between write and record
        store.merge(raw, last)
    store.merge(raw, second)
    seen = staging.stage_events(raw.where(F.col("id") <= second)).count()
    kept = store.spark.read.parquet(store.totals).agg(F.sum("calls")).first()[0]
    assert kept == seen
    store.merge(raw, last)
    assert store.read().agg(F.sum("call_count")).first()[0] == staging.stage_events(raw.where("id is not null")).count()


def test_passing_refresh_reports_and_alerts(spark, small_dir):
    raw = _clean(read_raw_events(spark, small_dir))
    result = refresh.hourly_refresh(
        raw, tempfile.mkdtemp(prefix="refresh-"), as_of=datetime(2026, 3, 2, tzinfo=timezone.utc), lookback=timedelta(days=30)
    )
    assert result.passed
    report = result.report.collect()
    assert report == sorted(report, key=lambda r: -r.total_cost_usd)
    total = result.report_total.first()[0]
    assert abs(total - sum(r.total_cost_usd for r in report)) < 1e-9
    assert result.alert_count.first()[0] == result.alerts.count()


def test_archive_rerun_replaces_and_round_trips(spark, odd_dir):
    raw = read_raw_events(spark, odd_dir)
    path = os.path.join(tempfile.mkdtemp(prefix="archive-"), "events")
    first = {tuple(r) for r in archive.archive_by_day(raw, path).collect()}
    second = {tuple(r) for r in archive.archive_by_day(raw, path).collect()}
    assert first == second
    assert sum(n for _, n in second) == raw.count()
    back = spark.read.parquet(path).drop("event_date")
    assert back.exceptAll(raw.select(*back.columns)).count() == 0
    assert raw.select(*back.columns).exceptAll(back).count() == 0


def test_jdbc_round_trip_keeps_every_value(spark, odd_dir):
    back = jobs.export_raw_events_jdbc(spark, odd_dir)
    raw = read_raw_events(spark, odd_dir)
    assert back.exceptAll(raw).count() == 0 and raw.exceptAll(back).count() == 0


def test_upsert_equals_rebuild_and_rerun_counts_nothing_twice(spark, odd_dir):
    raw = read_raw_events(spark, odd_dir)
    store = upsert.DailyMartStore(spark, tempfile.mkdtemp(prefix="upsert-"))
    cuts = upsert.id_cut_points(raw, 5)
    for cut in cuts[:3]:
        store.merge(raw, cut)
    store.merge(raw, cuts[2])  # a rerun of the same increment
    for cut in cuts[3:]:
        store.merge(raw, cut)
    rebuilt = marts.daily_team_cost(staging.stage_events(raw))
    stored = store.read().select(*rebuilt.columns)
    key = ["event_date", "team", "model", "provider", "call_count", "unique_users", "unique_features"]
    assert stored.count() == rebuilt.count()
    assert stored.select(*key).exceptAll(rebuilt.select(*key)).count() == 0
    assert store.last_merged_id() == cuts[-1]


def test_publish_views_counts_match_queries(spark, small_dir):
    counts = {r.view_name: r.row_count for r in jobs.publish_views(spark, small_dir).collect()}
    assert counts["stg_inference_events"] == jobs.staged_events(spark, small_dir).count()
    assert counts["fct_cost_anomalies"] == jobs.cost_anomalies(spark, small_dir).count()


def test_refresh_outcome_matches_the_report_decision(spark, small_dir):
    raw = read_raw_events(spark, small_dir)
    dirty = refresh.refresh_outcome(raw).collect()
    clean = refresh.refresh_outcome(_clean(raw)).collect()
    assert len(dirty) == len(clean) == 12
    assert not any(r.report_produced for r in dirty)
    assert all(r.report_produced for r in clean) and all(r.failures == 0 for r in clean)


def test_run_from_the_call_log_reports_every_timed_event(spark, small_dir):
    report = jobs.call_log_to_report(spark, small_dir)
    events = jobs.meter_call_log(spark, small_dir).withColumn("id", F.monotonically_increasing_id())
    expected = reports.team_cost_report(marts.daily_team_cost(staging.stage_events(events)))
    rows = [tuple(r) for r in report.collect()]
    assert rows and sum(r[1] for r in rows) == events.where("event_ts is not null").count()
    assert_same_rows(rows, [tuple(r) for r in expected.collect()], report.columns)
