"""Run one job from the command line.

    python -m tokenledger daily_team_cost /data/tables --out /data/marts/daily
    python -m tokenledger hourly_refresh /data/tables --as-of 2026-03-02T00:00 --lookback-hours 24
    python -m tokenledger --list

Without ``--out`` the first rows are printed.  The session is taken from the
environment (``PYSPARK_SUBMIT_ARGS``, ``spark-defaults.conf`` or an active session).
"""

from __future__ import annotations

import argparse
import inspect
import sys
from datetime import datetime, timedelta, timezone

from pyspark.sql import SparkSession

from . import jobs


def job_names() -> list[str]:
    return sorted(
        name
        for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if fn.__module__ == jobs.__name__ and not name.startswith("_")
    )


def utc_time(text: str) -> datetime:
    time = datetime.fromisoformat(text)
    return time if time.tzinfo else time.replace(tzinfo=timezone.utc)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="tokenledger", description="Run one tokenledger job.")
    parser.add_argument("job", nargs="?", help="job name, e.g. daily_team_cost")
    parser.add_argument("tables_dir", nargs="?", help="folder holding <table>.parquet source tables")
    parser.add_argument("--out", help="write the result here as Parquet (replacing it)")
    parser.add_argument("--rows", type=int, default=20, help="rows to print without --out")
    parser.add_argument("--as-of", type=utc_time, help="report time of alerts, UTC unless it names an offset")
    parser.add_argument("--lookback-hours", type=float, help="how far alerts look back from the report time")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    if args.list:
        print("\n".join(job_names()))
        return 0
    if args.job not in job_names() or not args.tables_dir:
        parser.error(f"give a job ({', '.join(job_names()[:3])}, ...) and a tables folder; --list shows all jobs")
    job = getattr(jobs, args.job)
    options = {"as_of": args.as_of, "lookback": None if args.lookback_hours is None else timedelta(hours=args.lookback_hours)}
    options = {name: value for name, value in options.items() if value is not None}
    if not options.keys() <= inspect.signature(job).parameters.keys():
        parser.error(f"{args.job} takes no report time")
    spark = SparkSession.builder.appName(f"tokenledger-{args.job}").getOrCreate()
    result = job(spark, args.tables_dir, **options)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.rows, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
