"""Command-line runner.

    python -m shoptrail list
    python -m shoptrail run QUERY --tables DIR [--out DIR] [--show N]
    python -m shoptrail daily (--tables DIR | --log PATH) --out DIR

``run`` computes one query over a tables folder and either shows its first
rows or writes it as a new Parquet version under ``--out``.  ``daily``
parses the live log once and writes the three reports and the quarantine;
``--log`` reads it from JSON-lines text, one file or a folder.
Without a ``--master`` the session runs in local mode.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession


def _session(master: str | None) -> SparkSession:
    from shoptrail.session import RECOMMENDED_CONF, local_session

    if master is None:
        return local_session()
    builder = SparkSession.builder.master(master).appName("shoptrail")
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="shoptrail")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list")
    run = sub.add_parser("run")
    run.add_argument("query")
    run.add_argument("--tables", required=True)
    run.add_argument("--out")
    run.add_argument("--show", type=int, default=20)
    run.add_argument("--master")
    daily = sub.add_parser("daily")
    source = daily.add_mutually_exclusive_group(required=True)
    source.add_argument("--tables")
    source.add_argument("--log")
    daily.add_argument("--out", required=True)
    daily.add_argument("--master")
    args = parser.parse_args(argv)

    from shoptrail.plans import jobs, registry
    from shoptrail.sources import tables

    if args.command == "list":
        print("\n".join(sorted(registry.queries())))
        return 0
    spark = _session(args.master)
    if args.command == "daily":
        lines = tables.read_text_log(spark, args.log) if args.log else tables.track_lines(spark, args.tables)
        jobs.run_daily_reports(spark, lines, args.out).show(truncate=False)
        return 0
    fn = registry.queries().get(args.query)
    if fn is None:
        print(f"unknown query {args.query!r}; see 'python -m shoptrail list'", file=sys.stderr)
        return 2
    df = fn(spark, args.tables)
    if args.out:
        print(tables.write_table(df, args.out))
    else:
        df.show(args.show, truncate=80)
    return 0


if __name__ == "__main__":
    sys.exit(main())
