"""Streaming jobs: the landed trade feed read as a stream, results upserted into tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketbars.session import run_folder
from marketbars.sources.tables import read_table
from marketbars.streaming import feeds as SF

# A pattern, so that the table may be one file or a folder of part files.
FEED_PATTERN = "feed_bars.parque[t]"


def stream_latest_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest trade bar per symbol and session, maintained from the feed as a stream."""
    folder = run_folder(spark, "stream_latest_bars")
    stream = SF.read_landed_stream(spark, f"{tables_dir}/{FEED_PATTERN}")
    SF.run_to_table(
        SF.latest_bars(stream), f"{folder}/table", f"{folder}/checkpoint",
        ["symbol", "date"], ["month"], SF.LATEST_SCHEMA, "stream_latest_bars",
    )
    return spark.read.schema(SF.LATEST_SCHEMA).parquet(f"{folder}/table").drop("month")


def stream_run_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running landed, kept and dropped row counts per run and feed, from the feed as a stream."""
    folder = run_folder(spark, "stream_run_counts")
    stream = SF.read_landed_stream(spark, f"{tables_dir}/{FEED_PATTERN}")
    requests = read_table(spark, tables_dir, "feed_requests")
    SF.run_to_table(
        SF.run_counts(stream, requests), f"{folder}/table", f"{folder}/checkpoint",
        ["run_id", "what_to_show"], ["what_to_show"], SF.RUN_COUNTS_SCHEMA, "stream_run_counts",
    )
    return spark.read.schema(SF.RUN_COUNTS_SCHEMA).parquet(f"{folder}/table").select(*SF.RUN_COUNTS_SCHEMA.fieldNames())
