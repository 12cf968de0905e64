"""The command-line entry point runs a job and writes its result."""

import os
import tempfile

from tokenledger.__main__ import job_names, main


def test_cli_writes_job_result(spark, small_dir):
    out = os.path.join(tempfile.mkdtemp(prefix="cli-"), "daily")
    assert main(["daily_team_cost", small_dir, "--out", out]) == 0
    assert spark.read.parquet(out).count() > 0


def test_cli_lists_jobs():
    names = job_names()
    assert "daily_team_cost" in names and "stream_raw_events" in names


def test_cli_takes_a_report_time(spark, small_dir):
    out = tempfile.mkdtemp(prefix="cli-")
    args = ["alert_count", small_dir, "--lookback-hours", "1", "--out"]
    early = [*args, os.path.join(out, "early"), "--as-of", "2000-01-01"]
    late = [*args, os.path.join(out, "late"), "--as-of", "2100-01-01T00:00+02:00"]
    assert main(early) == main(late) == 0
    assert spark.read.parquet(os.path.join(out, "early")).first()[0] > 0
    assert spark.read.parquet(os.path.join(out, "late")).first()[0] == 0
