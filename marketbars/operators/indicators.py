"""Daily indicators per symbol over the aligned panel.

Every window runs per symbol in date order and counts rows, so gap rows take up
window slots. The plan is ordered to share one hash exchange by symbol: the
native windows (rolling high, lags) come first, then a single grouped pandas pass
runs the recursive smoothers, whose grouping is already satisfied by the windows'
partitioning. Moving averages are taken in that pass too, or by windows without it. Values are computed over whole series
and only then masked on gap rows, so filtering dates must happen afterwards.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketbars.config import IndicatorConfig
from marketbars.functions.ratios import safe_ratio
from marketbars.functions.smoothing import WindowMean, exponential, smooth_per_series, wilder
from marketbars.functions.windows import full_window_max, full_window_mean, series_window

INDICATOR_COLUMNS = ["sma200", "sma50", "ema20", "rsi14", "atr14", "rolling_high_20", "volume_sma50"]
SMOOTHED = {"ema20", "rsi14", "atr14"}


def gap_row() -> Column:
    """True on gap rows (``is_missing_bar`` true, null counting as false)."""
    return F.coalesce(F.col("is_missing_bar"), F.lit(False))


def mask_gaps(col: Column) -> Column:
    """Null a value on gap rows."""
    return F.when(~gap_row(), col)


def adjustment_ratio() -> Column:
    """``adj_close / close``, 1.0 when undefined; the stored factor is ignored."""
    return safe_ratio("adj_close", "close")


def with_adjusted_range(df: DataFrame) -> DataFrame:
    """Add ``adj_high`` and ``adj_low``: high and low scaled by the adjustment ratio."""
    r = adjustment_ratio()
    return df.withColumns({"adj_high": F.col("high") * r, "adj_low": F.col("low") * r})


def true_range(prev_close: Column) -> Column:
    """Greatest of ``|h-l|``, ``|h-p|`` and ``|l-p|`` on adjusted prices, skipping null
    terms; just ``|h-l|`` on a first row or after a gap, null when all are null."""
    h, lo = F.col("adj_high"), F.col("adj_low")
    return F.greatest(F.abs(h - lo), F.abs(h - prev_close), F.abs(lo - prev_close))


def moving_averages(cfg: IndicatorConfig) -> dict[str, tuple[str, int]]:
    """The source column and number of rows of each moving average."""
    averages = {"sma200": ("adj_close", cfg.sma_long), "sma50": ("adj_close", cfg.sma_short)}
    return averages | ({"volume_sma50": ("volume", cfg.volume_sma)} if cfg.include_volume_sma50 else {})


def with_native_windows(df: DataFrame, cfg: IndicatorConfig, need: set[str]) -> DataFrame:
    """Add the window indicators in ``need`` plus the inputs of the smoothers."""
    w = series_window()
    cols: dict[str, Column] = {}
    if not need & SMOOTHED:
        cols |= {target: full_window_mean(source, size) for target, (source, size) in moving_averages(cfg).items() if target in need}
    if "volume_sma50" in need and not cfg.include_volume_sma50:
        cols["volume_sma50"] = F.lit(None).cast("double")
    if "rolling_high_20" in need:
        cols["rolling_high_20"] = full_window_max("adj_high", cfg.rolling_high)
    prev_close = F.lag("adj_close").over(w)
    if "rsi14" in need:
        d = F.col("adj_close") - prev_close
        cols["_gain"] = F.when(d > 0, d).when(d.isNotNull(), F.lit(0.0))
        cols["_loss"] = F.when(d < 0, -d).when(d.isNotNull(), F.lit(0.0))
    if "atr14" in need or "tr" in need:
        cols["tr"] = true_range(prev_close)
    return df.withColumns(cols) if cols else df


def with_smoothed(df: DataFrame, cfg: IndicatorConfig, need: set[str]) -> DataFrame:
    """Run the recursive smoothers and moving averages needed by ``need`` in one grouped pass."""
    specs = []
    means = [WindowMean(source, target, size) for target, (source, size) in moving_averages(cfg).items() if target in need]
    if "ema20" in need:
        specs.append(exponential("adj_close", "ema20", cfg.ema))
    if "rsi14" in need:
        specs += [wilder("_gain", "_avg_gain", cfg.rsi), wilder("_loss", "_avg_loss", cfg.rsi)]
    if "atr14" in need:
        specs.append(wilder("tr", "atr14", cfg.atr))
    out = smooth_per_series(df, specs, means)
    if "rsi14" in need:
        g, lo = F.col("_avg_gain"), F.col("_avg_loss")
        rsi = F.when(g.isNull() | lo.isNull(), F.lit(None).cast("double")).when(
            lo == 0, F.lit(100.0)
        ).otherwise(100.0 - 100.0 / (1.0 + g / lo))
        out = out.withColumn("rsi14", rsi)
    return out


def compute_features(
    panel: DataFrame,
    cfg: IndicatorConfig | None = None,
    need: set[str] | None = None,
    keep_helpers: bool = False,
) -> DataFrame:
    """Add indicators to a panel with one row per ``(symbol, date)``.

    ``need`` selects indicators (default: all seven plus ``indicator_ready``);
    asking only for window indicators skips the Python pass entirely. All
    values are nulled on gap rows, where ``indicator_ready`` is false.
    """
    cfg = cfg or IndicatorConfig()
    need = set(INDICATOR_COLUMNS) | {"indicator_ready"} if need is None else set(need)
    if "indicator_ready" in need:
        need |= set(INDICATOR_COLUMNS)
    df = panel
    if {"high", "low", "close", "adj_close"} <= set(panel.columns):
        df = with_adjusted_range(df)
    df = with_native_windows(df, cfg, need)
    if need & SMOOTHED:
        df = with_smoothed(df, cfg, need)
    present = [c for c in INDICATOR_COLUMNS if c in need]
    masked = {c: mask_gaps(F.col(c)) for c in present}
    if "tr" in need:
        masked["tr"] = F.col("tr")
    df = df.withColumns(masked)
    if "indicator_ready" in need:
        ready_cols = [c for c in INDICATOR_COLUMNS if c != "volume_sma50" or cfg.include_volume_sma50]
        ready = F.lit(True)
        for c in ready_cols:
            ready = ready & F.col(c).isNotNull()
        df = df.withColumn("indicator_ready", ready & ~gap_row())
    if not keep_helpers:
        df = df.drop(*[c for c in ("_gain", "_loss", "_avg_gain", "_avg_loss") if c in df.columns])
        if "tr" not in need and "tr" in df.columns:
            df = df.drop("tr")
    return df


FEATURE_COLUMNS = [
    "symbol", "date", "open", "high", "low", "close", "adj_close", "volume", "is_missing_bar",
    "pulled_at_utc", "adj_high", "adj_low", "sma200", "sma50", "ema20", "rsi14", "atr14",
    "rolling_high_20", "volume_sma50", "indicator_ready",
]


def feature_layer(current: DataFrame, cfg: IndicatorConfig | None = None) -> DataFrame:
    """The feature layer: the current panel's bar columns plus every indicator."""
    base = current.select(
        "symbol", "date", "open", "high", "low", "close", "adj_close", "volume",
        "is_missing_bar", "pulled_at_utc",
    )
    return compute_features(base, cfg).select(*FEATURE_COLUMNS)


def indicator_summary(features: DataFrame) -> DataFrame:
    """Per symbol plus one total row (symbol null): rows, ready rows, first ready date."""
    return (
        features.rollup("symbol")
        .agg(
            F.count(F.lit(1)).alias("total_rows"),
            F.count_if(F.col("indicator_ready")).alias("indicator_ready_rows"),
            F.min(F.when(F.col("indicator_ready"), F.col("date"))).alias("first_ready_date"),
        )
        .select("symbol", "total_rows", "indicator_ready_rows", "first_ready_date")
    )
