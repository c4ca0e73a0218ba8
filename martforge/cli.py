"""Command-line entry for scheduled runs: ``spark-submit martforge/cli.py <command>``.

Commands:

* ``ingest --csv DIR [--database raw] [--only FILE ...]``: load the declared CSV
  exports into raw tables and print the load report;
* ``audit --csv DIR [--database raw]``: print the read-only load audit; exits 1
  when a declared raw table is missing;
* ``refresh [--exports DIR] [--gate]``: rebuild staging, the measures view and
  the marts, run every layer's checks and print the layer statuses; reads
  ``<DIR>/<name>.parquet`` when ``--exports`` is given, else the raw tables;
  with ``--gate``, exits 1 when a layer fails.

The Spark session comes from ``spark-submit``; nothing here sets cluster options.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from martforge.plans.catalogue import MANIFEST, read_sources
from martforge.plans.refresh import FAILED, Databases, refresh
from martforge.sources.ingest import MissingTableError, ingest, load_status, raise_if_unloaded


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="martforge", description="Load, audit and refresh the catalogue.")
    commands = parser.add_subparsers(dest="command", required=True)
    load = commands.add_parser("ingest", help="load CSV exports into raw tables")
    load.add_argument("--csv", required=True, help="folder holding the CSV exports")
    load.add_argument("--database", default="raw")
    load.add_argument("--only", nargs="+", help="declared file names to load (default: all)")
    audit = commands.add_parser("audit", help="report files and raw tables without writing")
    audit.add_argument("--csv", required=True)
    audit.add_argument("--database", default="raw")
    run = commands.add_parser("refresh", help="rebuild every layer and run its checks")
    run.add_argument("--exports", help="folder of <name>.parquet exports standing for the raw tables")
    run.add_argument("--gate", action="store_true", help="stop at the first layer with an error-level failure")
    run.add_argument("--raw-database", default="raw")
    run.add_argument("--staging-database", default="stg")
    run.add_argument("--mart-database", default="mart")
    run.add_argument("--checks-database", default="checks")
    return parser


def main(argv: list[str] | None = None) -> int:
    """Run one command; returns the process exit code."""
    args = _parser().parse_args(argv)
    spark = SparkSession.builder.appName(f"martforge-{args.command}").getOrCreate()
    if args.command == "ingest":
        ingest(spark, args.csv, MANIFEST, args.database, only=args.only, parallelism=4).show(truncate=False)
        return 0
    if args.command == "audit":
        report = load_status(spark, args.csv, MANIFEST, args.database)
        report.show(truncate=False)
        try:
            raise_if_unloaded(report)
        except MissingTableError as missing:
            print(missing, file=sys.stderr)
            return 1
        return 0
    databases = Databases(args.raw_database, args.staging_database, args.mart_database, args.checks_database)
    raw = read_sources(spark, args.exports) if args.exports else None
    result = refresh(spark, raw, databases=databases, gate=args.gate)
    result.layers_frame(spark).show(truncate=False)
    print("build seconds per layer:", result.build_seconds)
    result.checks_frame(spark).where("status != 'pass'").show(100, truncate=False)
    failed = any(status == FAILED for _, status, _ in result.layers)
    return 1 if args.gate and failed else 0


if __name__ == "__main__":
    sys.exit(main())
