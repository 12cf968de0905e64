"""Laws of the topic codec and message validation."""

import os
import tempfile

from pyspark.sql import functions as F

from tokenledger import jobs
from tokenledger.operators import messages
from tokenledger.schemas import EVENT_FIELDS, RAW_EVENTS_SCHEMA
from tokenledger.sources import messages as codec
from tokenledger.sources.tables import read_messages, read_raw_events


def test_encode_then_decode_is_identity_on_odd_rows(spark, odd_dir):
    raw = read_raw_events(spark, odd_dir)
    back = codec.decode_events(codec.encode_events(raw), keep=("id",)).drop("event_at")
    assert back.exceptAll(raw).count() == 0 and raw.exceptAll(back).count() == 0


def test_encoding_keeps_nulls_unicode_and_long_text(spark):
    # Made-up events with awkward values.
    rows = [
        (1, None, None, None, None, None, None, None, None, None, None, None),
        (2, 1, "équipe\t", "ユーザー", "f" * 2000, "m", "", 0, 0, 1e-300, -0.0, ""),
        (3, 2**62, " pad ", "u", 'quote " and \\ backslash', "m", "p", 2**31 - 1, -5, 0.1 + 0.2, 1.7976931348623157e308, "r"),
    ]
    raw = spark.createDataFrame(rows, RAW_EVENTS_SCHEMA)
    enc = codec.encode_events(raw)
    for r in enc.collect():
        assert all(f'"{f}":' in r.value for f in EVENT_FIELDS)
    back = codec.decode_events(enc, keep=("id",)).drop("event_at")
    assert sorted(back.collect()) == sorted(raw.collect())


def test_publish_writes_keyless_messages(spark, small_dir):
    path = os.path.join(tempfile.mkdtemp(prefix="topic-"), "topic")
    encoded = codec.encode_events(read_raw_events(spark, small_dir))
    codec.publish_messages(encoded, path=path)
    topic = spark.read.parquet(path)
    assert topic.columns == ["value"]
    assert topic.count() == encoded.count()


def test_quarantine_splits_every_message_once(spark, odd_dir):
    msgs = read_messages(spark, odd_dir)
    good, bad = messages.quarantine_messages(msgs, os.path.join(tempfile.mkdtemp(prefix="q-"), "m"))
    assert good.count() + bad.count() == msgs.count()
    assert good.where(F.col("event_ts").isNull()).count() == 0
    assert set(r.reason for r in bad.select("reason").distinct().collect()) <= {"not_json_object", "no_event_time"}


def test_late_arrival_shares_sum_to_one(spark, small_dir):
    rows = jobs.late_arrival_profile(spark, small_dir).collect()
    assert abs(sum(r.share for r in rows) - 1.0) < 1e-12


def test_only_a_single_json_object_counts(spark):
    texts = ['{"event_ts":1000}', "{}", ' {"event_ts":1000} ', '{"event_ts":1000} xyz', '{"event_ts":1000}{"event_ts":2}', '{"event_ts":1000},{"event_ts":2}', "{'event_ts':1000}", "null", "[]", "1", "", None, '{"cost_usd":"NaN"}']
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = rows.select("i", codec.is_json_object(rows["t"]).alias("object"), codec.parse_wire(rows["t"]).alias("wire")).orderBy("i").collect()
    assert [r["object"] for r in got] == [True] * 3 + [False] * 9 + [True]
    assert [r["wire"] and r["wire"]["event_ts"] for r in got] == [1000, None, 1000, *[None] * 10]
    assert got[-1]["wire"]["cost_usd"] is None
