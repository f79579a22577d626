"""Command line: list the named jobs or run one and write its result.

    python -m marketbars list
    python -m marketbars run JOB TABLES_DIR OUTPUT [--format parquet] [--master local[8]]

``TABLES_DIR`` holds the landed tables (``ticker_lines``, ``feed_requests``,
``feed_bars``, ``panel_bars``). ``OUTPUT`` must not exist yet; a result is never
written over another. Under ``spark-submit`` leave out ``--master`` so the
cluster's session settings apply.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from marketbars.plans.catalog import JOBS
from marketbars.session import RECOMMENDED_CONF


def session(master: str | None) -> SparkSession:
    """The running session, or a new one; recommended SQL settings are applied where
    the session leaves them unset (other settings are fixed at startup)."""
    builder = SparkSession.builder.appName("marketbars")
    if master:
        builder = builder.master(master)
    spark = builder.getOrCreate()
    for key, value in RECOMMENDED_CONF.items():
        if key.startswith("spark.sql.") and spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m marketbars", description="Run a named marketbars job.")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="print the job names")
    run = sub.add_parser("run", help="run a job and write its result")
    run.add_argument("job", choices=sorted(JOBS))
    run.add_argument("tables_dir")
    run.add_argument("output")
    run.add_argument("--format", default="parquet", choices=["parquet", "json", "csv"])
    run.add_argument("--master", default=None)
    args = parser.parse_args(argv)
    if args.command == "list":
        print("\n".join(sorted(JOBS)))
        return 0
    spark = session(args.master)
    result = JOBS[args.job](spark, args.tables_dir)
    writer = result.write.mode("errorifexists").format(args.format)
    if args.format == "csv":
        writer = writer.option("header", True)
    writer.save(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
