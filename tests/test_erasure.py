"""Erasing users from the event archive."""

import os

import pytest
from pyspark.sql import functions as F

from tokenledger.plans import archive, erasure
from tokenledger.schemas import RAW_EVENTS_SCHEMA
from tokenledger.sources.tables import read_raw_events

DAY = 86_400_000


def stored_files(path):
    return {os.path.join(d, f) for d, _, files in os.walk(path) for f in files if f.endswith(".parquet")}


def same_rows(a, b):
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


@pytest.fixture
def events(spark, tmp_path):
    # made-up users: Ann alone on day 1, with Bob on day 2 and without a time; day 3 is Bob's
    users = [(1, "ann"), (1, " ANN "), (2, "ann"), (2, "bob"), (2, None), (3, "bob"), (None, "Ann"), (None, "bob"), (2, "bob")]
    rows = [(i, None if day is None else day * DAY, "t", user, *[None] * 8) for i, (day, user) in enumerate(users)]
    raw = spark.createDataFrame(rows, RAW_EVENTS_SCHEMA)
    archive.archive_by_day(raw, str(tmp_path / "events"))
    return raw, str(tmp_path / "events")


def read(spark, path):
    return spark.read.schema(erasure.ARCHIVE_SCHEMA).parquet(path).drop("event_date")


def test_only_touched_days_are_rewritten(spark, events, tmp_path):
    raw, path = events
    before = stored_files(path)
    erased = erasure.erase_users(spark, path, ["ann"], str(tmp_path / "request"))
    assert sorted((str(r[0]), r[1], r[2]) for r in erased.collect()) == [("1970-01-02", 2, 0), ("1970-01-03", 1, 3), ("None", 1, 1)]
    assert same_rows(read(spark, path), raw.where("user_id is null or lower(trim(user_id)) <> 'ann'"))
    kept = {f for f in before if "1970-01-04" in f}
    assert kept and before & stored_files(path) == kept
    files = stored_files(path)
    assert erasure.erase_users(spark, path, ["ann"], str(tmp_path / "again")).collect() == [] and stored_files(path) == files


@pytest.mark.parametrize("stop_after", ["kept rows stored", "some partitions replaced"])
def test_a_stopped_erasure_goes_on_without_loss(spark, events, tmp_path, monkeypatch, stop_after):
    raw, path = events
    work = str(tmp_path / "request")

    def stop(kept, touched, archive):
        if stop_after == "some partitions replaced":  # the state between removing old files and adding new ones
            spark.createDataFrame([], RAW_EVENTS_SCHEMA).write.mode("overwrite").parquet(os.path.join(archive, "event_date=1970-01-03"))
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch:
        patch.setattr(erasure, "put_in_place", stop)
        with pytest.raises(RuntimeError):
            erasure.erase_users(spark, path, ["ann"], work)
    assert erasure.erase_users(spark, path, ["ann"], work).agg(F.sum("erased_rows")).first()[0] == 4
    assert same_rows(read(spark, path), raw.where("user_id is null or lower(trim(user_id)) <> 'ann'"))


def test_other_users_rows_stay_as_they_were(spark, odd_dir, tmp_path):
    raw, path = read_raw_events(spark, odd_dir), str(tmp_path / "events")
    archive.archive_by_day(raw, path)
    erasure.erase_users(spark, path, ["svc-eval-runner", "unknown"], str(tmp_path / "request"))
    others = raw.where("user_id is null or lower(trim(user_id)) not in ('svc-eval-runner', 'unknown')")
    assert same_rows(read(spark, path), others)
