"""Runs one job and writes its result.

    python -m wxrollup <job> <data_dir> <output> [--format parquet|csv] [--list]
    spark-submit --py-files wxrollup.zip wxrollup/__main__.py daily_report s3://bucket/weather s3://bucket/out/report

    python -m wxrollup previous_day_run <data_dir> <output> --history <table> [--as-of 2024-06-01T06:00:00+00:00]

With --history, previous_day_run fetches every location's previous day, writes
its archive, rejects and report below the output folder and appends to the
history table; days already there are left as they are. Otherwise a job is any function ``job(spark, data_dir, ...)`` of the plans and
streaming modules; it runs with its default parameters.
"""

import argparse
import datetime as dt
import importlib
import inspect
import sys

MODULES = ["wxrollup.plans.daily", "wxrollup.plans.climate", "wxrollup.plans.quality",
           "wxrollup.plans.locations", "wxrollup.plans.files", "wxrollup.plans.models", "wxrollup.plans.series",
           "wxrollup.plans.audit", "wxrollup.plans.pipeline", "wxrollup.streaming.monitor", "wxrollup.streaming.archive",
           "wxrollup.streaming.outages"]


def jobs() -> dict:
    """Every public function of the job modules whose first parameters are (spark, data_dir)."""
    found = {}
    for name in MODULES:
        module = importlib.import_module(name)
        for attr, fn in vars(module).items():
            if attr.startswith("_") or not inspect.isfunction(fn) or fn.__module__ != name:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "data_dir"]:
                found[attr] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="wxrollup", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("data_dir", nargs="?")
    parser.add_argument("output", nargs="?")
    parser.add_argument("--format", choices=["parquet", "csv"], default="parquet")
    parser.add_argument("--history", help="history table that the scheduled run appends to")
    parser.add_argument("--as-of", type=dt.datetime.fromisoformat, help="instant of the scheduled run, with its offset; now if left out")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    available = jobs()
    if args.list or not args.job:
        print("\n".join(sorted(available)))
        return 0
    if args.job not in available or not args.data_dir or not args.output:
        parser.error("need a known job, a data folder and an output path (see --list)")
    if args.history and args.job != "previous_day_run":
        parser.error("--history belongs to previous_day_run")
    from pyspark.sql import SparkSession
    spark = SparkSession.builder.appName(f"wxrollup-{args.job}").getOrCreate()
    if args.history:
        from wxrollup.plans.pipeline import run_previous_day
        from wxrollup.sources import tables
        run_previous_day(spark, tables.locations(spark, args.data_dir), args.history, args.output,
                         args.as_of or dt.datetime.now(dt.timezone.utc), skip_existing=True)
        return 0
    result = available[args.job](spark, args.data_dir)
    writer = result.write.mode("errorifexists")
    if args.format == "csv":
        writer.option("header", True).csv(args.output)
    else:
        writer.parquet(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
