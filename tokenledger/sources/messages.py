"""The event topic's wire format: one UTF-8 JSON object per usage event.

Decoding parses each message once.  Numeric fields are typed by ``from_json``,
which yields NULL for that field alone when the JSON value has the wrong type (a
quoted number, a fraction in an integer field).  String fields are parsed as
VARIANT so that only a JSON string is accepted; a number or object there is
NULL too.  A message that is not a JSON object decodes to NULL in every field.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.columns import event_seconds
from ..schemas import EVENT_FIELDS, EVENT_SCHEMA

STRING_FIELDS = tuple(f.name for f in EVENT_SCHEMA.fields if isinstance(f.dataType, T.StringType))

#: Parse schema: numeric fields typed, string fields as VARIANT for an exact type test.
WIRE_SCHEMA = T.StructType(
    [
        T.StructField(f.name, T.VariantType() if f.name in STRING_FIELDS else f.dataType)
        for f in EVENT_SCHEMA.fields
    ]
)

#: Every field as VARIANT: tells a JSON null from a missing key.
RAW_TYPES_SCHEMA = T.StructType([T.StructField(f, T.VariantType()) for f in EVENT_FIELDS])


def message_text(value: Column | str = "value") -> Column:
    c = F.col(value) if isinstance(value, str) else value
    return c.cast("string")


def json_object(text: Column, schema: T.StructType | str) -> Column:
    """The text as a struct if it is one JSON object and nothing else, or NULL.

    ``schema`` may be a list of fields as in SQL.

    Spark stops reading after the first value.  Inside an array, whatever follows it
    is an error or a second element, and neither counts as an object.
    """
    options = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    values = F.from_json(F.concat(F.lit("["), text, F.lit("]")), f"array<struct<{schema}>>" if isinstance(schema, str) else T.ArrayType(schema), options)
    return F.when(F.size(values) == 1, F.get(values, F.lit(0)))


def is_json_object(text: Column) -> Column:
    """True when the text is a JSON object (``{}`` included) and nothing else."""
    return json_object(text, T.StructType([T.StructField("any", T.VariantType())])).isNotNull()


def _typed_field(parsed: Column, name: str) -> Column:
    v = parsed.getField(name)
    if name in STRING_FIELDS:
        return F.when(F.schema_of_variant(v) == F.lit("STRING"), v.cast("string"))
    return v


def parse_wire(text: Column) -> Column:
    """The message text parsed once into the wire struct."""
    return json_object(text, WIRE_SCHEMA)


def typed_fields(parsed: str = "_wire") -> list[Column]:
    """The eleven typed event fields from a parsed wire-struct column, in message order."""
    return [_typed_field(F.col(parsed), f).alias(f) for f in EVENT_FIELDS]


def with_decoded_fields(df: DataFrame, text: Column, keep: Sequence[str | Column]) -> DataFrame:
    """``keep`` columns plus the eleven typed fields of ``text``.

    The text is parsed in its own projection and the fields are read from the
    parsed struct, so each message is parsed exactly once however many fields
    are extracted.
    """
    parsed = df.select(*keep, parse_wire(text).alias("_wire"))
    kept = [F.col(c) for c in parsed.columns if c != "_wire"]
    return parsed.select(*kept, *typed_fields("_wire"))


def decode_events(messages: DataFrame, keep: Sequence[str] = ("msg_partition", "msg_offset")) -> DataFrame:
    """Decode topic messages into ``keep`` columns, the eleven fields and ``event_at``.

    ``event_at`` is ``event_ts div 1000`` as whole UTC seconds.  Works on batch
    and streaming DataFrames alike; each message yields exactly one row.
    """
    fields = with_decoded_fields(messages, message_text("value"), keep)
    return fields.withColumn("event_at", F.timestamp_seconds(event_seconds("event_ts")))


def encode_events(events: DataFrame, key: str | None = "id") -> DataFrame:
    """Serialise events as JSON objects with all eleven keys; NULL is written as ``null``.

    Doubles are written in shortest round-trip form, so decoding gives back the
    same double.
    """
    body = F.to_json(F.struct(*[F.col(f) for f in EVENT_FIELDS]), {"ignoreNullFields": "false"})
    cols = [F.col(key)] if key else []
    return events.select(*cols, body.alias("value"))


def publishable(encoded: DataFrame) -> DataFrame:
    """Messages as a topic sink takes them: a binary ``value`` and no key."""
    return encoded.select(F.col("value").cast("binary").alias("value"))


def publish_messages(encoded: DataFrame, path: str | None = None, kafka_options: dict | None = None) -> None:
    """Publish each value as one message without a key.

    With ``kafka_options`` (bootstrap servers and topic) the batch goes to Kafka;
    otherwise the messages are appended to a Parquet topic folder at ``path``.
    """
    msgs = publishable(encoded)
    if kafka_options:
        msgs.write.format("kafka").options(**kafka_options).save()
    else:
        msgs.write.mode("append").parquet(path)
