"""Compact the append-only cleaned layer: current rows only, in few files.

A compaction writes a new version of the layer beside the old one, checks it, and only
then publishes it. Stopped at any point, it leaves the version published before. Old
versions stay until their owner removes them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketbars.operators.panel import current_panel, is_real
from marketbars.session import run_folder
from marketbars.sources.layers import current_version, publish_version, read_layer, replace_partitions
from marketbars.sources.reports import new_run_id, utc_now_iso
from marketbars.sources.tables import PANEL_BARS, read_whole_table


def compact_panel(panel: DataFrame, base: str) -> None:
    """Publish the current row of every key of ``panel`` as a new version of the layer at ``base``."""
    spark, version = panel.sparkSession, new_run_id()
    path = f"{base}/{version}"
    replace_partitions(current_panel(panel).select(*panel.columns), path, ["symbol"])
    compacted = read_layer(spark, path, panel.schema, ["symbol"])
    check_compacted(panel, compacted)
    publish_version(spark, base, version, utc_now_iso())


def check_compacted(panel: DataFrame, compacted: DataFrame) -> None:
    """Raise unless every key of ``panel`` has one row in ``compacted``, with its latest pull."""
    keys = panel.groupBy("symbol", "date").agg(F.max("pulled_at_utc").alias("pull"))
    facts = [F.count(F.lit(1)).alias("n"), F.sum(F.xxhash64("symbol", "date", "pull").cast("decimal(38,0)")).alias("digest")]
    want = keys.agg(*facts).first()
    found = compacted.select("symbol", "date", F.col("pulled_at_utc").alias("pull")).agg(*facts).first()
    if want != found:
        raise RuntimeError(f"the compacted layer has {found['n']} rows that don't match the {want['n']} keys of the stored one")


def read_compacted(spark: SparkSession, base: str) -> DataFrame:
    """The layer's published version."""
    path = current_version(spark, base)
    if path is None:
        raise ValueError(f"no version of {base} was published")
    return read_layer(spark, path, PANEL_BARS, ["symbol"]).select(*PANEL_BARS.fieldNames())


def compact_cleaned_layer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compact the stored panel; per symbol, its files and rows before, and its rows, bars and latest pull after."""
    base = run_folder(spark, "compact_cleaned_layer")
    panel = read_whole_table(spark, tables_dir, "panel_bars")
    compact_panel(panel, base)
    before = panel.groupBy("symbol").agg(F.count_distinct("file_name").alias("files_before"), F.count(F.lit(1)).alias("rows_before"))
    after = read_compacted(spark, base).groupBy("symbol").agg(
        F.count(F.lit(1)).alias("rows_after"), F.count_if(is_real()).alias("bars_after"), F.max("pulled_at_utc").alias("last_pull")
    )
    return before.join(after, "symbol").select("symbol", "files_before", "rows_before", "rows_after", "bars_after", "last_pull")
