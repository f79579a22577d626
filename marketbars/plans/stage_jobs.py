"""The daily stages as jobs over landed tables. Each runs its stage into a new folder
below the shared checkpoint folder, with the layers and reports that the stage writes,
and returns the layer or report read back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketbars.operators import ingest as I
from marketbars.operators.quality import CLEANED_COLUMNS
from marketbars.plans import stages as S
from marketbars.plans.feed_jobs import load_cleaning, load_ingested, requested_symbols
from marketbars.session import run_folder
from marketbars.sources.layers import read_layer, read_stored
from marketbars.sources.reports import new_run_id, write_report
from marketbars.sources.tables import read_whole_table

REGIME_COLUMNS = [
    "symbol", "date", "adj_close", "sma200", "sma50", "regime_known", "regime_on",
    "benchmark_adj_close", "benchmark_sma200", "regime_benchmark_symbol",
]
RUN_REPORT = "run_id long, symbol string, trade_rows long, succeeded boolean, adjustment_method string, warning string"
QUALITY_REPORT = (
    "symbols_requested long, source_rows long, duplicate_rows_removed long, invalid_rows_removed long, "
    "outlier_rows_flagged long, aligned_rows long, missing_bar_rows long, outlier_threshold double"
)


def _ingest(spark: SparkSession, tables_dir: str, name: str) -> S.StageResult:
    bars = read_whole_table(spark, tables_dir, "feed_bars")
    requests = read_whole_table(spark, tables_dir, "feed_requests")
    return S.ingest_stage(spark, bars, requests, S.Layout(run_folder(spark, name)))


def ingest_daily_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed trade bars with adjusted close, factor, method and provenance, from the
    normalized layer; the raw layer, the quarantine and the run reports are written too."""
    layer = read_layer(spark, _ingest(spark, tables_dir, "ingest_daily_bars").output, S.NORMALIZED_SCHEMA, ["symbol"])
    return layer.select(*I.INGESTED_COLUMNS)


def ingest_run_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run and requested symbol: rows ingested, method, success and warning."""
    return spark.read.schema(RUN_REPORT).json(_ingest(spark, tables_dir, "ingest_run_report").report)


def _clean(spark: SparkSession, tables_dir: str, name: str) -> S.StageResult:
    for table in ("feed_bars", "feed_requests"):
        read_whole_table(spark, tables_dir, table)
    layout = S.Layout(run_folder(spark, name))
    return S.write_cleaned(load_ingested(spark, tables_dir), requested_symbols(spark, tables_dir), layout)


def clean_daily_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid bars of every requested symbol on the observed calendar, from the cleaned layer."""
    layer = read_layer(spark, _clean(spark, tables_dir, "clean_daily_bars").output, S.CLEANED_SCHEMA, ["symbol"])
    return layer.select(*CLEANED_COLUMNS)


def quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of a cleaning run, from the report that it writes; no layer is written for it."""
    summary = load_cleaning(spark, tables_dir).summary()
    report = write_report(summary, f"{run_folder(spark, 'quality_report')}/reports", new_run_id(), "normalization_report")
    return spark.read.schema(QUALITY_REPORT).json(report)


def _features(spark: SparkSession, tables_dir: str, name: str) -> S.Layout:
    layout = S.Layout(run_folder(spark, name))
    S.write_features(read_whole_table(spark, tables_dir, "panel_bars"), layout)
    return layout


def compute_indicators(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every indicator on the current version of each stored bar, from the feature layer."""
    layout = _features(spark, tables_dir, "compute_indicators")
    return read_layer(spark, layout.features, S.FEATURES_SCHEMA, ["symbol"]).select(*S.FEATURE_COLUMNS)


def market_regime_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every feature row with its date's market regime, from the regime layer."""
    layout = _features(spark, tables_dir, "market_regime_filter")
    S.regime_stage(spark, layout, None)
    layer = read_stored(spark, layout.regime, ["symbol"])
    return layer.select(*REGIME_COLUMNS, *[c for c in layer.columns if c not in REGIME_COLUMNS])


def trend_eligibility_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trend flags on every row of the regime layer, from the trend layer."""
    layout = _features(spark, tables_dir, "trend_eligibility_filter")
    S.regime_stage(spark, layout, None)
    S.trend_stage(spark, layout, None)
    layer = read_stored(spark, layout.trend, ["symbol"])
    return layer.select("symbol", "date", "regime_on", "trend_known", "trend_eligible")
