"""Declared schemas of the source tables and of the event message.

Sources are always read with these schemas rather than inferred ones, so a job
never depends on what a particular file happens to contain.
"""

from pyspark.sql import types as T

#: The eleven fields of one usage event, in message order.
EVENT_FIELDS = (
    "event_ts",
    "team",
    "user_id",
    "feature",
    "model",
    "provider",
    "input_tokens",
    "output_tokens",
    "cost_usd",
    "latency_ms",
    "request_id",
)

#: Attribution dimensions that staging trims and lower-cases.
DIMENSIONS = ("team", "user_id", "feature", "model", "provider")

EVENT_SCHEMA = T.StructType(
    [
        T.StructField("event_ts", T.LongType()),
        T.StructField("team", T.StringType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("feature", T.StringType()),
        T.StructField("model", T.StringType()),
        T.StructField("provider", T.StringType()),
        T.StructField("input_tokens", T.IntegerType()),
        T.StructField("output_tokens", T.IntegerType()),
        T.StructField("cost_usd", T.DoubleType()),
        T.StructField("latency_ms", T.DoubleType()),
        T.StructField("request_id", T.StringType()),
    ]
)

RAW_EVENTS_SCHEMA = T.StructType([T.StructField("id", T.LongType())] + EVENT_SCHEMA.fields)

#: Decoded events with their time as a timestamp.
TIMED_EVENT_SCHEMA = T.StructType(EVENT_SCHEMA.fields + [T.StructField("event_at", T.TimestampType())])

MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("msg_partition", T.IntegerType()),
        T.StructField("msg_offset", T.LongType()),
        T.StructField("msg_ts", T.TimestampType()),
        T.StructField("topic", T.StringType()),
        T.StructField("value", T.BinaryType()),
    ]
)

CALL_LOG_SCHEMA = T.StructType(
    [
        T.StructField("call_id", T.StringType()),
        T.StructField("headers", T.MapType(T.StringType(), T.StringType())),
        T.StructField("request_body", T.StringType()),
        T.StructField("response_body", T.StringType()),
        T.StructField("status_code", T.IntegerType()),
        T.StructField("started_at", T.TimestampType()),
        T.StructField("finished_at", T.TimestampType()),
    ]
)

PRICE_SCHEMA = T.StructType(
    [
        T.StructField("model", T.StringType()),
        T.StructField("input_rate", T.DecimalType(10, 5)),
        T.StructField("output_rate", T.DecimalType(10, 5)),
    ]
)

BUDGET_SCHEMA = T.StructType(
    [
        T.StructField("budget_id", T.LongType()),
        T.StructField("team", T.StringType()),
        T.StructField("month", T.DateType()),
        T.StructField("budget_usd", T.DecimalType(12, 2)),
    ]
)

TABLE_SCHEMAS = {
    "inference_events": RAW_EVENTS_SCHEMA,
    "event_messages": MESSAGE_SCHEMA,
    "call_log": CALL_LOG_SCHEMA,
    "model_prices": PRICE_SCHEMA,
    "budgets": BUDGET_SCHEMA,
}
