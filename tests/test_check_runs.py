"""The history of daily check runs."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tokenledger import jobs
from tokenledger.operators.marts import daily_team_cost
from tokenledger.operators.quality import quality_verdicts
from tokenledger.operators.staging import stage_events
from tokenledger.plans.check_runs import VERDICT_SCHEMA, daily_runs, run_history, store_runs
from tokenledger.schemas import RAW_EVENTS_SCHEMA
from tokenledger.sources.tables import read_raw_events


def verdicts(raw):
    staged = stage_events(raw)
    return {tuple(r)[:4] for r in quality_verdicts(raw, staged, daily_team_cost(staged, ordered=False)).collect()}


def of_run(runs, day):
    return {(r["relation"], r["test"], r["column_name"], r["failures"]) for r in runs if r["run_date"] == day}


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_runs_equal_checks_over_the_rows_of_their_day(spark, request, folder):
    raw = read_raw_events(spark, request.getfixturevalue(folder)).cache()
    runs = daily_runs(raw).collect()
    days = sorted({r["run_date"] for r in runs})
    assert of_run(runs, days[-1]) == verdicts(raw)
    for day in (days[0], days[len(days) // 2]):
        end = (day - dt.date(1970, 1, 1)).days * 86_400_000 + 86_400_000
        assert of_run(runs, day) == verdicts(raw.where(F.col("event_ts").isNull() | (F.col("event_ts") < end)))
    raw.unpersist()  # or later plans over the same table read the stored rows


def test_a_key_fails_from_the_day_of_its_second_row(spark):
    ids = {1: [1, 3, 3], 2: [2, 2], 3: [4], 4: [None, 4], 5: [5, 6, 7]}
    rows = [(i, None if day is None else day * 86_400_000, "t", *[None] * 9) for i, days in ids.items() for day in days]
    runs = daily_runs(spark.createDataFrame(rows, RAW_EVENTS_SCHEMA)).where("test = 'unique' and relation = 'inference_events'").orderBy("run_date")
    # key 2 fails from day 2, key 1 from day 3, key 4 from day 4, as every run sees its untimed row, and key 5 from day 6
    assert [r["failures"] for r in runs.collect()] == [0, 1, 2, 3, 3, 4, 4]
    assert daily_runs(spark.createDataFrame([], RAW_EVENTS_SCHEMA)).collect() == []


def test_failing_since_and_repeated_runs(spark, tmp_path):
    path, day = str(tmp_path / "runs"), lambda d: dt.date(2026, 2, d)
    run = lambda d, failures: spark.createDataFrame([("r", "unique", "id", failures, day(d))], VERDICT_SCHEMA)
    for d, failures in ((1, 2), (2, 0), (4, 1), (7, 3), (8, 5), (8, 4)):
        store_runs(run(d, failures), path)
    got = {r["run_date"].day: (r["failures"], r["failing_since"] and r["failing_since"].day) for r in run_history(spark, path).collect()}
    assert got == {1: (2, 1), 2: (0, None), 4: (1, 4), 7: (3, 4), 8: (4, 4)}


def test_job(spark, small_dir):
    rows = jobs.check_run_history(spark, small_dir)
    assert rows.columns == ["run_date", "relation", "test", "column_name", "failures", "failing_since"]
    assert rows.count() == 12 * rows.select("run_date").distinct().count()
