"""The stored cleaned panel: current versions, coverage and version audits.

The stored layer is append-only, so a key ``(symbol, date)`` may hold several
versions: later pulls, corrections, a bar filling an older gap row, exact
copies. The current version is the latest pull, a null pull time losing to any
other, with ties going to the last read ``(file_name, row_no, panel_row_id)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketbars.functions.versions import nulls_lose, nulls_win, pick_max
from marketbars.operators.calendar import observed_calendar, symbol_session_grid

PANEL_KEY = ["symbol", "date"]
READ_ORDER = ["file_name", "row_no", "panel_row_id"]


def current_panel(panel: DataFrame, nulls_win_pull: bool = False, with_audit: bool = False) -> DataFrame:
    """One row per ``(symbol, date)``: the current stored version with all its columns.

    ``nulls_win_pull=True`` restores the original cache rule where a null pull
    time beats every other (it lets an old gap row hide a later bar).
    ``with_audit`` adds ``versions`` and ``any_gap_version``.
    """
    pull_order = nulls_win("pulled_at_utc") if nulls_win_pull else nulls_lose("pulled_at_utc")
    order = pull_order + [F.col(c) for c in READ_ORDER]
    keep = [c for c in panel.columns if c not in PANEL_KEY]
    extra = {}
    if with_audit:
        extra = {
            "versions": F.count(F.lit(1)),
            "any_gap_version": F.bool_or(F.coalesce(F.col("is_missing_bar"), F.lit(False))),
        }
    return pick_max(panel, PANEL_KEY, order, keep, extra)


def dedupe_latest_pull(panel: DataFrame) -> DataFrame:
    """Per key: ``panel_row_id`` kept, ``versions``, and ``filled_gap`` (the kept row is a
    bar while some other version of the key is a gap row)."""
    cur = current_panel(panel, with_audit=True)
    kept_is_bar = ~F.coalesce(F.col("is_missing_bar"), F.lit(False))
    return cur.select(
        "symbol",
        "date",
        "panel_row_id",
        "versions",
        (kept_is_bar & F.col("any_gap_version")).alias("filled_gap"),
    )


def is_real(col: str = "is_missing_bar"):
    """A real bar row: ``is_missing_bar`` false (null counts as false, so as real)."""
    return ~F.coalesce(F.col(col), F.lit(False))


def calendar_align_panel(panel: DataFrame) -> DataFrame:
    """Rebuild the aligned grid from current versions: every symbol of the panel on
    every observed session, with ``has_bar`` and the bar's ``adj_close``."""
    cur = current_panel(panel)
    real = cur.where(is_real())
    calendar = observed_calendar(real)
    symbols = panel.select("symbol").distinct()
    grid = symbol_session_grid(symbols, calendar)
    bars = real.select("symbol", "date", "adj_close", F.lit(True).alias("has_bar"))
    return grid.join(bars, PANEL_KEY, "left").select(
        "symbol",
        "date",
        F.coalesce(F.col("has_bar"), F.lit(False)).alias("has_bar"),
        "adj_close",
    )


def symbol_coverage(panel: DataFrame) -> DataFrame:
    """Per symbol: calendar rows, bars, first and last bar dates, gap rows strictly
    inside that span and the longest run of consecutive inner gap rows."""
    cur = current_panel(panel).select("symbol", "date", "is_missing_bar")
    w = Window.partitionBy("symbol").orderBy("date")
    span = Window.partitionBy("symbol")
    real = is_real()
    flagged = (
        cur.withColumn("_real", real)
        .withColumn("_bars_before", F.sum(F.col("_real").cast("long")).over(w.rowsBetween(Window.unboundedPreceding, 0)))
        .withColumn("_first", F.min(F.when(F.col("_real"), F.col("date"))).over(span))
        .withColumn("_last", F.max(F.when(F.col("_real"), F.col("date"))).over(span))
    )
    inner_gap = (~F.col("_real")) & (F.col("date") > F.col("_first")) & (F.col("date") < F.col("_last"))
    runs = (
        flagged.where(inner_gap)
        .groupBy("symbol", "_bars_before")
        .agg(F.count(F.lit(1)).alias("_len"))
        .groupBy("symbol")
        .agg(F.sum("_len").alias("inner_gaps"), F.max("_len").alias("longest_inner_gap"))
    )
    per_symbol = flagged.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("calendar_rows"),
        F.count_if(F.col("_real")).alias("bars"),
        F.min(F.when(F.col("_real"), F.col("date"))).alias("first_bar_date"),
        F.max(F.when(F.col("_real"), F.col("date"))).alias("last_bar_date"),
    )
    return per_symbol.join(runs, "symbol", "left").select(
        "symbol",
        "calendar_rows",
        "bars",
        "first_bar_date",
        "last_bar_date",
        F.coalesce("inner_gaps", F.lit(0)).cast("long").alias("inner_gaps"),
        F.coalesce("longest_inner_gap", F.lit(0)).cast("long").alias("longest_inner_gap"),
    )


def stale_gap_versions(panel: DataFrame) -> DataFrame:
    """Keys holding both a gap version and a bar version; ``gap_wins_if_nulls_win`` tells
    whether a null-pull gap row would hide the bar under a nulls-win rule."""
    gap = F.coalesce(F.col("is_missing_bar"), F.lit(False))
    per_key = panel.groupBy(*PANEL_KEY).agg(
        F.count_if(gap).alias("gap_versions"),
        F.count_if(~gap).alias("bar_versions"),
        F.max(F.when(~gap, F.col("pulled_at_utc"))).alias("latest_bar_pull"),
        F.bool_or(gap & F.col("pulled_at_utc").isNull()).alias("gap_wins_if_nulls_win"),
    )
    return per_key.where((F.col("gap_versions") > 0) & (F.col("bar_versions") > 0))
