"""Jobs over the landed feeds: ingestion, cleaning and their audits. Each takes
``(spark, tables_dir)`` and reads ``feed_bars`` and ``feed_requests`` there."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketbars.config import CleanConfig, IngestConfig
from marketbars.functions.text import normalize_symbol
from marketbars.operators import ingest as I
from marketbars.operators import quality as Q
from marketbars.operators import requests as R
from marketbars.sources.tables import read_table


def load_feeds(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, tables_dir, "feed_bars"), read_table(spark, tables_dir, "feed_requests")


def load_ingested(spark: SparkSession, tables_dir: str, keep_order: bool = True, cfg: IngestConfig | None = None) -> DataFrame:
    bars, requests = load_feeds(spark, tables_dir)
    return I.ingest_bars(bars, requests, cfg, keep_order=keep_order)


def requested_symbols(spark: SparkSession, tables_dir: str) -> DataFrame:
    requests = read_table(spark, tables_dir, "feed_requests")
    return requests.select(normalize_symbol("symbol").alias("symbol")).distinct()


def load_cleaning(spark: SparkSession, tables_dir: str, cfg: CleanConfig | None = None) -> Q.Cleaning:
    return Q.Cleaning(load_ingested(spark, tables_dir), requested_symbols(spark, tables_dir), cfg)


# -- ingestion ---------------------------------------------------------------

def bar_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed rows that ingestion drops, with the first failing check."""
    return I.quarantine(read_table(spark, tables_dir, "feed_bars"))


def adjusted_feed_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run and symbol: coverage of the trade feed against the adjusted feed."""
    bars, requests = load_feeds(spark, tables_dir)
    return I.adjusted_feed_overlap(I.typed_feed_rows(bars, requests))


def feed_request_health(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vendor request outcomes per run and feed."""
    return R.feed_request_health(read_table(spark, tables_dir, "feed_requests"))


def retry_queue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Symbols and feeds whose latest request returned no bars."""
    return R.retry_queue(read_table(spark, tables_dir, "feed_requests"))


def repull_corrections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bars whose values changed between the first and the latest pull."""
    return I.repull_corrections(load_ingested(spark, tables_dir))


def adjustment_factor_steps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dividend and split events seen as steps in the adjustment factor."""
    return I.adjustment_factor_steps(load_ingested(spark, tables_dir))


# -- cleaning ----------------------------------------------------------------

def dedupe_keep_last_read(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per symbol and date, the ingested row read last and the number of versions."""
    return I.keep_last_read(load_ingested(spark, tables_dir))


def valid_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validity of every ingested trade bar with the first failed rule."""
    return Q.valid_bars(load_ingested(spark, tables_dir, keep_order=False))


def outlier_jumps(spark: SparkSession, tables_dir: str, threshold: float = 0.20) -> DataFrame:
    """Day-over-day adjusted-close jumps above ``threshold`` in the valid bars."""
    cleaning = load_cleaning(spark, tables_dir)
    return Q.outlier_jumps(cleaning.valid, threshold)


def observed_calendar(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trading calendar derived from the dates carrying valid bars."""
    return load_cleaning(spark, tables_dir).calendar.select("date", "symbols_with_bar", "session_no")


def missing_bar_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stretches of consecutive missing sessions per symbol in the cleaned panel."""
    return Q.missing_bar_runs(load_cleaning(spark, tables_dir).aligned())


def return_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate return percentiles per symbol."""
    cleaning = load_cleaning(spark, tables_dir)
    return Q.return_quantiles(cleaning.valid)
