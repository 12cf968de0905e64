"""Profiles and validation of the event topic's messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import event_seconds
from ..schemas import EVENT_FIELDS
from ..sources.messages import (
    RAW_TYPES_SCHEMA,
    decode_events,
    is_json_object,
    message_text,
    with_decoded_fields,
)

#: Delay buckets in milliseconds, upper bounds inclusive; 'early' is a negative delay.
LATENESS_ALLOWANCE_MS = 120_000
DELAY_BUCKETS = (
    ("on_time", LATENESS_ALLOWANCE_MS),
    ("late_30m", 1_800_000),
    ("late_1h", 3_600_000),
)


def late_arrival_profile(messages: DataFrame) -> DataFrame:
    """How late messages reach the topic relative to their event time.

    ``delay_ms`` is broker time minus ``event_ts``.  One row per non-empty bucket
    with its message count, share of all timed messages, and largest delay.
    """
    decoded = decode_events(messages, keep=("msg_ts",)).where(F.col("event_ts").isNotNull())
    delay = F.unix_millis(F.col("msg_ts")) - F.col("event_ts")
    bucket = F.when(delay < 0, F.lit("early"))
    for name, upper in DELAY_BUCKETS:
        bucket = bucket.when(delay <= upper, F.lit(name))
    bucket = bucket.otherwise(F.lit("late_more"))
    per_bucket = decoded.groupBy(bucket.alias("delay_bucket")).agg(
        F.count(F.lit(1)).alias("messages"), F.max(delay).alias("max_delay_ms")
    )
    total = F.sum("messages").over(Window.partitionBy())
    return per_bucket.select(
        "delay_bucket", "messages", (F.col("messages") / total).cast("double").alias("share"), "max_delay_ms"
    )


def schema_violation_counts(messages: DataFrame) -> DataFrame:
    """Per event field: how many JSON-object messages lack it, hold null, or hold a mistyped value.

    A value is mistyped when it is present and not null but decodes to NULL.  The
    counts are conditional sums in one aggregate, then unpivoted to one row per
    field.
    """
    text = message_text("value")
    keys = F.json_object_keys(text)
    raw_types = F.from_json(text, RAW_TYPES_SCHEMA)
    objs = with_decoded_fields(
        messages.where(is_json_object(text)), text, [keys.alias("_keys"), raw_types.alias("_raw")]
    )
    aggs = []
    for f in EVENT_FIELDS:
        present = F.array_contains(F.col("_keys"), f)
        is_null = F.schema_of_variant(F.col("_raw").getField(f)) == F.lit("VOID")
        aggs += [
            F.count_if(~present).alias(f"{f}__missing"),
            F.count_if(present & is_null).alias(f"{f}__null"),
            F.count_if(present & ~is_null & F.col(f).isNull()).alias(f"{f}__mistyped"),
        ]
    counts = objs.agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(f).alias("field"),
                F.col(f"{f}__missing").alias("missing"),
                F.col(f"{f}__null").alias("explicit_null"),
                F.col(f"{f}__mistyped").alias("mistyped"),
            )
            for f in EVENT_FIELDS
        ]
    )
    return counts.select(F.explode(rows).alias("r")).select("r.*")


def classify_messages(messages: DataFrame) -> DataFrame:
    """Decode messages and mark each good or bad, with the reason a bad one is set aside.

    ``reason`` is 'not_json_object' for a value that is not a JSON object, else
    'no_event_time' when ``event_ts`` decodes to NULL, else NULL (a good message).
    """
    text = message_text("value")
    decoded = with_decoded_fields(
        messages,
        text,
        ["msg_partition", "msg_offset", text.alias("value_text"), is_json_object(text).alias("_is_object")],
    )
    reason = (
        F.when(~F.col("_is_object"), F.lit("not_json_object"))
        .when(F.col("event_ts").isNull(), F.lit("no_event_time"))
    )
    return decoded.withColumn("event_at", F.timestamp_seconds(event_seconds("event_ts"))).withColumn(
        "reason", reason
    ).drop("_is_object")


def good_messages(classified: DataFrame) -> DataFrame:
    return classified.where(F.col("reason").isNull()).select(
        "msg_partition", "msg_offset", *EVENT_FIELDS, "event_at"
    )


def bad_messages(classified: DataFrame) -> DataFrame:
    return classified.where(F.col("reason").isNotNull()).select(
        "msg_partition", "msg_offset", "reason", F.col("value_text").alias("value")
    )


def quarantine_messages(messages: DataFrame, path: str) -> tuple[DataFrame, DataFrame]:
    """Split messages into a raw table of good events and a quarantine table of bad ones.

    Both tables are written in one pass over the input, as two partitions of one
    folder keyed by ``outcome``; returns readers for the good and the bad table.
    Every input message lands in exactly one of them.
    """
    classified = classify_messages(messages).withColumn(
        "outcome", F.when(F.col("reason").isNull(), F.lit("good")).otherwise(F.lit("bad"))
    )
    classified.write.mode("overwrite").partitionBy("outcome").parquet(path)
    spark = messages.sparkSession
    stored = spark.read.parquet(path)
    good = good_messages(stored.where(F.col("outcome") == "good"))
    bad = bad_messages(stored.where(F.col("outcome") == "bad"))
    return good, bad
