"""Stateful streaming jobs over the event topic and the gateway call log.

Each ``start_*`` function starts one query with its own checkpoint and returns
the handle; the trigger is a processing-time interval, or ``None`` to process
everything available and stop.  State is always bounded: by a watermark, by a
small key space, or kept in the target table instead of the state store.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..functions.columns import SECONDS_PER_HOUR, event_seconds, normalize_dimension, usd_sum
from ..operators.marts import flag_anomalies
from ..operators.metering import metered_columns, price_metered
from ..schemas import EVENT_FIELDS
from ..sources.messages import is_json_object, message_text, with_decoded_fields
from .ingest import LATENESS, TRIGGER_INTERVAL, with_trigger
from .tables import KEY, PART, day_versioned_sink, insert_once_sink, read_day_versioned, replace_rows, versioned_sink
from .windows import sliding_team_cost, user_sessions

MERGE_SESSIONS_EARLY = "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition"
RUNNING_TEAM_SCHEMA = "team string, calls bigint, total_cost_usd double, last_event_ts bigint"
HOURLY_UPSERT_SCHEMA = "event_hour timestamp, team string, model string, call_count bigint, total_cost_usd double, day string"


def _file_sink(df: DataFrame, path: str, checkpoint: str, trigger: str | None, mode: str = "append") -> StreamingQuery:
    writer = (
        df.writeStream.format("parquet")
        .outputMode(mode)
        .option("path", path)
        .option("checkpointLocation", checkpoint)
    )
    return with_trigger(writer, trigger).start()


def _day(time: str):
    """UTC day of a timestamp, as a folder name."""
    return F.coalesce(F.date_from_unix_date(F.floor(F.unix_seconds(time) / 86400).cast("int")).cast("string"), F.lit("none"))


def start_dedup_events(messages: DataFrame, path: str, checkpoint: str, trigger: str | None = TRIGGER_INTERVAL) -> StreamingQuery:
    """Drop producer retries: byte-identical messages become one decoded event.

    Only JSON-object messages with an event time are kept.  The key is the SHA-256
    of the message bytes; the stored table itself tells which were seen, so an event
    is neither lost nor repeated, whatever its delay.
    """

    def decoded(batch: DataFrame) -> DataFrame:
        text = message_text("value")
        rows = with_decoded_fields(batch, text, [F.sha2(F.col("value"), 256).alias(KEY), is_json_object(text).alias("_obj")])
        rows = rows.where(F.col("_obj") & F.col("event_ts").isNotNull()).withColumn("event_at", F.timestamp_seconds(event_seconds("event_ts")))
        return rows.select(*EVENT_FIELDS, "event_at", KEY, _day("event_at").alias(PART))

    writer = messages.writeStream.foreachBatch(insert_once_sink(path, decoded)).option("checkpointLocation", checkpoint)
    return with_trigger(writer, trigger).start()


def start_running_team_cost(
    decoded: DataFrame, root: str, checkpoint: str, trigger: str | None = TRIGGER_INTERVAL
) -> StreamingQuery:
    """Running calls, cost and last event time per raw team, upserted every micro-batch.

    The aggregate's state holds one row per team; each batch's changed totals
    replace the stored rows with the same team.
    """
    totals = decoded.groupBy("team").agg(
        F.count(F.lit(1)).alias("calls"),
        usd_sum("cost_usd").alias("total_cost_usd"),
        F.max("event_ts").alias("last_event_ts"),
    )
    sink = versioned_sink(root, RUNNING_TEAM_SCHEMA, lambda cur, changed: replace_rows(cur, changed, ["team"]))
    writer = totals.writeStream.outputMode("update").foreachBatch(sink).option("checkpointLocation", checkpoint)
    return with_trigger(writer, trigger).start()


def start_hourly_cost_upsert(
    decoded: DataFrame, root: str, checkpoint: str, trigger: str | None = TRIGGER_INTERVAL
) -> StreamingQuery:
    """Keep an hourly team-model cost table current, late rows included.

    Each micro-batch is aggregated on its own and merged additively into the
    stored table, so no streaming state grows with history; late and repeated
    messages simply add to their hour.  The table is stored by UTC day and a batch
    rewrites only the days it touches, so its cost follows the batch, not the
    table's history.
    """

    def delta_of(batch: DataFrame) -> DataFrame:
        timed = batch.where(F.col("event_at").isNotNull())
        secs = F.unix_seconds("event_at")
        hour = F.timestamp_seconds(secs - F.pmod(secs, F.lit(SECONDS_PER_HOUR)))
        return (
            timed.groupBy(hour.alias("event_hour"), "team", "model")
            .agg(F.count(F.lit(1)).alias("call_count"), usd_sum("cost_usd").alias("total_cost_usd"))
            .withColumn("day", F.date_format(F.date_from_unix_date(F.floor(F.unix_seconds("event_hour") / 86400).cast("int")), "yyyy-MM-dd"))
        )

    sink = day_versioned_sink(
        root, HOURLY_UPSERT_SCHEMA, delta_of, ["event_hour", "team", "model"], ["call_count", "total_cost_usd"]
    )
    writer = decoded.select("event_at", "team", "model", "cost_usd").writeStream.foreachBatch(sink).option(
        "checkpointLocation", checkpoint
    )
    return with_trigger(writer, trigger).start()


def read_hourly_cost_table(spark, root: str) -> DataFrame:
    """The current hourly cost table written by :func:`start_hourly_cost_upsert`."""
    return read_day_versioned(spark, root, HOURLY_UPSERT_SCHEMA).select(
        "event_hour", "team", "model", "call_count", "total_cost_usd"
    )


def start_sliding_cost(
    decoded: DataFrame, path: str, checkpoint: str, trigger: str | None = TRIGGER_INTERVAL, lateness: str = LATENESS
) -> StreamingQuery:
    """Five-minute cost per raw team sliding every minute, emitted once per window."""
    windows = sliding_team_cost(decoded.withWatermark("event_at", lateness))
    return _file_sink(windows, path, checkpoint, trigger)


def start_user_sessions(
    decoded: DataFrame,
    path: str,
    checkpoint: str,
    trigger: str | None = TRIGGER_INTERVAL,
    gap_seconds: int = 600,
    lateness: str = LATENESS,
) -> StreamingQuery:
    """Sessions per raw user with an inactivity gap, emitted once the watermark passes their end.

    Each task merges its sessions before the shuffle, so that a busy service account
    sends a few sessions to its task instead of all its events.
    """
    conf = decoded.sparkSession.conf
    before = conf.get(MERGE_SESSIONS_EARLY)
    conf.set(MERGE_SESSIONS_EARLY, "true")
    try:
        sessions = user_sessions(decoded.withWatermark("event_at", lateness), gap_seconds)
        return _file_sink(sessions, path, checkpoint, trigger)  # a started stream keeps the settings it started with
    finally:
        conf.set(MERGE_SESSIONS_EARLY, before)


def start_anomaly_alerts(
    decoded: DataFrame,
    baseline: DataFrame,
    path: str,
    checkpoint: str,
    trigger: str | None = TRIGGER_INTERVAL,
    lateness: str = LATENESS,
    k: float = 2.0,
) -> StreamingQuery:
    """Alert once on each finished hour that costs over mean + ``k`` standard deviations of its team and model.

    ``baseline`` holds the stored hourly baseline, one row per team and model.  Names and
    costs of the stream are cleaned as in staging.
    """
    clean = decoded.select(
        "event_at", normalize_dimension("team").alias("team"), normalize_dimension("model").alias("model"), F.coalesce("cost_usd", F.lit(0.0)).alias("cost_usd")
    )
    hours = clean.withWatermark("event_at", lateness).groupBy(F.window("event_at", "1 hour").alias("hour"), "team", "model")
    hourly = hours.agg(usd_sum("cost_usd").alias("hourly_cost_usd")).select(F.col("hour.start").alias("event_hour"), "team", "model", "hourly_cost_usd")
    alerts = flag_anomalies(hourly.join(baseline, ["team", "model"]), k).where("is_anomaly")
    columns = ("event_hour", "team", "model", "hourly_cost_usd", "avg_hourly_cost", "stddev_hourly_cost", "cost_ratio")
    return _file_sink(alerts.select(*columns), path, checkpoint, trigger)


def start_meter_calls(
    calls: DataFrame,
    prices: DataFrame,
    path: str,
    checkpoint: str,
    trigger: str | None = TRIGGER_INTERVAL,
) -> StreamingQuery:
    """Meter the call log continuously, emitting each successful call's priced event once.

    A call is known by ``call_id`` and the day it started; log rows that repeat one in
    the stored table are dropped, whatever their delay.
    """

    def metered(batch: DataFrame) -> DataFrame:
        keyed = metered_columns(batch, prices).withColumn(KEY, F.col("call_id")).withColumn(PART, _day("started_at"))
        return price_metered(keyed, prices, keep=(KEY, PART))

    writer = calls.writeStream.foreachBatch(insert_once_sink(path, metered)).option("checkpointLocation", checkpoint)
    return with_trigger(writer, trigger).start()
