"""The whole hourly run, from the gateway's call log to the team cost report."""

from __future__ import annotations

import os
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.metering import meter_calls
from ..operators.reports import DEFAULT_AS_OF, DEFAULT_LOOKBACK
from ..schemas import EVENT_FIELDS
from ..sources.messages import decode_events, encode_events, publish_messages
from ..streaming.ingest import await_all, read_message_stream, start_raw_events
from .refresh import RefreshResult, hourly_refresh


def run_from_calls(
    calls: DataFrame,
    prices: DataFrame,
    work_dir: str,
    as_of: datetime = DEFAULT_AS_OF,
    lookback: timedelta = DEFAULT_LOOKBACK,
) -> RefreshResult:
    """Meter the calls, send the events over a topic into a raw event table, and refresh from that.

    The topic, the raw events and the refresh's tables are stored under ``work_dir``,
    which must be new.  Each raw event gets an id when it is stored.
    """
    spark = calls.sparkSession
    topic, streamed, table = (os.path.join(work_dir, name) for name in ("topic", "streamed_events", "inference_events"))
    publish_messages(encode_events(meter_calls(calls, prices), key=None), topic)
    decoded = decode_events(read_message_stream(spark, topic))
    await_all([start_raw_events(decoded, streamed, os.path.join(work_dir, "_checkpoint"), trigger=None)])
    spark.read.parquet(streamed).select(F.monotonically_increasing_id().alias("id"), *EVENT_FIELDS).write.parquet(table)
    return hourly_refresh(spark.read.parquet(table), os.path.join(work_dir, "refresh"), as_of, lookback)
