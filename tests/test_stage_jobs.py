"""Jobs of the daily stages: what they write, and the inputs that they refuse."""

from __future__ import annotations

import glob
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from marketbars.plans import stage_jobs as DJ
from marketbars.session import checkpoint_root


def copy_table(spark, source: str, change) -> str:
    """A tables folder that holds only the panel, changed."""
    folder = tempfile.mkdtemp(prefix="marketbars-test-")
    change(spark.read.parquet(f"{source}/panel_bars.parquet")).write.parquet(f"{folder}/panel_bars.parquet")
    return folder


def test_ingestion_writes_layers_quarantine_and_reports(spark, small_tables_dir):
    rows = DJ.ingest_run_report(spark, small_tables_dir).collect()
    newest = max(glob.glob(f"{checkpoint_root(spark)}/marketbars/ingest_run_report/*"), key=os.path.getmtime)
    for layer in ("raw", "normalized", "quarantine"):
        assert glob.glob(f"{newest}/{layer}/daily/**/*.parquet", recursive=True)
    runs = spark.read.json(f"{newest}/reports/*/ingestion_runs").collect()
    assert sum(r.requested for r in runs) == len(rows)
    assert sum(r.succeeded for r in runs) == sum(r.succeeded for r in rows)


def test_empty_panel_fails(spark, small_tables_dir):
    with pytest.raises(ValueError, match="no cleaned rows"):
        DJ.compute_indicators(spark, copy_table(spark, small_tables_dir, lambda df: df.limit(0)))


def test_missing_column_is_named(spark, small_tables_dir):
    with pytest.raises(ValueError, match="adj_close"):
        DJ.compute_indicators(spark, copy_table(spark, small_tables_dir, lambda df: df.drop("adj_close")))


def test_missing_benchmark_fails(spark, small_tables_dir):
    tables = copy_table(spark, small_tables_dir, lambda df: df.where(F.col("symbol") != "SPY"))
    with pytest.raises(ValueError, match="SPY"):
        DJ.market_regime_filter(spark, tables)
