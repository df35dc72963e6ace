"""Command line: run one report over a folder of shop tables.

    python -m storelens list
    python -m storelens run channel_summary /data/shop --show 20
    python -m storelens run funnel_dropoff /data/shop --output /data/reports/funnel

    python -m storelens run streaming_daily_traffic /data/shop --target /data/live/traffic

`--output` writes the result as Parquet (replacing what is there); `--show` prints rows. Reports that
keep tables or a checkpoint take `--target`, the folder for them: a rerun replaces the tables, and a
streaming report reads only the files that came since. Master and settings are those of
`spark-submit`; without it, Spark runs on this machine.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from storelens.plans import reports


def report_names() -> list[str]:
    return sorted(
        name
        for name, fn in inspect.getmembers(reports, inspect.isfunction)
        if fn.__module__ == reports.__name__ and not name.startswith("_")
    )


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="storelens", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the reports")
    run = sub.add_parser("run", help="run one report")
    run.add_argument("report", choices=report_names())
    run.add_argument("folder", help="folder holding <table>.parquet for the six shop tables")
    run.add_argument("--output", help="write the result as Parquet to this path")
    run.add_argument("--show", type=int, default=0, help="print this many rows")
    run.add_argument("--target", help="folder in which a writing report keeps its tables and checkpoint")
    args = parser.parse_args(argv)

    if args.command == "list":
        for name in report_names():
            doc = (getattr(reports, name).__doc__ or "").strip().splitlines()
            print(f"{name:34s} {doc[0] if doc else ''}")
        return 0

    from pyspark.sql import SparkSession

    report = getattr(reports, args.report)
    options = {"target": args.target} if args.target else {}
    if options.keys() - inspect.signature(report).parameters.keys():
        parser.error(f"{args.report} keeps no tables, so it takes no --target")
    df = report(SparkSession.builder.appName("storelens").getOrCreate(), args.folder, **options)
    if args.output:
        df.write.mode("overwrite").parquet(args.output)
    if args.show or not args.output:
        df.show(args.show or 20, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
