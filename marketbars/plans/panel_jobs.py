"""Jobs over the stored cleaned panel: current versions, indicators, regime, trend
and signals. Each takes ``(spark, tables_dir)``, reads ``panel_bars`` there and
returns a lazy DataFrame."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketbars.config import IndicatorConfig, StrategyConfig
from marketbars.operators import panel as P
from marketbars.operators import revisions as RV
from marketbars.operators.indicators import compute_features, feature_layer, indicator_summary
from marketbars.operators.signals import (
    apply_regime,
    entry_flags,
    rank_candidates as rank_top,
    rate_of_change as add_roc,
    regime_spells as spells,
    regime_table as build_regime,
    setup_flags,
    trend_flags,
)
from marketbars.session import checkpoint_root
from marketbars.sources.tables import read_table

BAR_COLUMNS = [
    "symbol", "date", "open", "high", "low", "close", "adj_close", "volume", "is_missing_bar", "pulled_at_utc",
]


VERSION_COLUMNS = ["symbol", "date", "pulled_at_utc", "file_name", "row_no", "panel_row_id"]


def bar_columns_for(need: set[str] | None) -> list[str]:
    """Bar columns an indicator set reads, so the scan and the version pick carry no others."""
    if need is None:
        return BAR_COLUMNS
    cols = {"symbol", "date", "is_missing_bar"}
    if need & {"sma200", "sma50", "ema20", "rsi14", "indicator_ready"}:
        cols.add("adj_close")
    if need & {"rolling_high_20", "atr14", "tr", "adj_high", "adj_low", "indicator_ready"}:
        cols |= {"high", "low", "close", "adj_close"}
    if need & {"volume_sma50", "indicator_ready"}:
        cols.add("volume")
    return [c for c in BAR_COLUMNS if c in cols]


def load_current_panel(
    spark: SparkSession,
    tables_dir: str,
    cutoff: dt.date | None = None,
    columns: list[str] | None = None,
    symbol: str | None = None,
) -> DataFrame:
    """Current version of every stored key with ``columns`` (default: all bar columns).

    ``cutoff`` keeps dates up to it and ``symbol`` one symbol; both filters reach
    the Parquet scan.
    """
    columns = columns or BAR_COLUMNS
    panel = read_table(spark, tables_dir, "panel_bars")
    if cutoff is not None:
        panel = panel.where(F.col("date") <= F.lit(cutoff))
    if symbol is not None:
        panel = panel.where(F.col("symbol") == symbol)
    panel = panel.select(*dict.fromkeys(VERSION_COLUMNS + columns))
    return P.current_panel(panel).select(*columns)


def load_features(
    spark: SparkSession,
    tables_dir: str,
    need: set[str] | None = None,
    cfg: IndicatorConfig | None = None,
    cutoff: dt.date | None = None,
) -> DataFrame:
    """Features over the current panel (all indicators unless ``need`` narrows them)."""
    current = load_current_panel(spark, tables_dir, cutoff, bar_columns_for(need))
    if need is None:
        return feature_layer(current, cfg)
    return compute_features(current, cfg, need)


def load_regime(
    spark: SparkSession, tables_dir: str, benchmark: str = "SPY", cutoff: dt.date | None = None
) -> DataFrame:
    """Regime dimension from the benchmark's rows only (pushed into the scan)."""
    current = load_current_panel(spark, tables_dir, cutoff, columns=bar_columns_for({"sma200"}), symbol=benchmark)
    return build_regime(compute_features(current, need={"sma200"}))


def load_signals(
    spark: SparkSession, tables_dir: str, cfg: StrategyConfig | None = None, cutoff: dt.date | None = None
) -> DataFrame:
    """Features with regime, trend, setup, entry and rate of change on every row.

    ``cutoff`` keeps stored bars dated on or before it; every step looks back
    only, so the flags on those dates equal the full-history ones.
    """
    cfg = cfg or StrategyConfig()
    features = load_features(spark, tables_dir, cutoff=cutoff)
    regime = load_regime(spark, tables_dir, cfg.benchmark_symbol, cutoff)
    df = trend_flags(apply_regime(features, regime, cfg.benchmark_symbol))
    df = entry_flags(setup_flags(df, cfg), cfg)
    return add_roc(df, cfg.roc_period)


# -- versions and coverage ---------------------------------------------------

def dedupe_latest_pull(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current version of each stored key with its version count and filled-gap flag."""
    return P.dedupe_latest_pull(read_table(spark, tables_dir, "panel_bars"))


def calendar_align_panel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every panel symbol on every observed session, with gaps marked."""
    return P.calendar_align_panel(read_table(spark, tables_dir, "panel_bars"))


def symbol_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per symbol span of real bars and the gaps inside it."""
    return P.symbol_coverage(read_table(spark, tables_dir, "panel_bars"))


def stale_gap_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys where an old gap row and a later real bar coexist."""
    return P.stale_gap_versions(read_table(spark, tables_dir, "panel_bars"))


# -- single indicators -------------------------------------------------------

def adjusted_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """High and low scaled by each bar's adjustment ratio."""
    return load_features(spark, tables_dir, need={"adj_high"}).select("symbol", "date", "adj_high", "adj_low")


def sma_long(spark: SparkSession, tables_dir: str) -> DataFrame:
    """200-row full-window mean of adjusted close."""
    return load_features(spark, tables_dir, need={"sma200"}).select("symbol", "date", "sma200")


def sma_short(spark: SparkSession, tables_dir: str) -> DataFrame:
    """50-row full-window mean of adjusted close."""
    return load_features(spark, tables_dir, need={"sma50"}).select("symbol", "date", "sma50")


def volume_sma(spark: SparkSession, tables_dir: str) -> DataFrame:
    """50-row full-window mean of unadjusted volume."""
    return load_features(spark, tables_dir, need={"volume_sma50"}).select("symbol", "date", "volume_sma50")


def rolling_high(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Highest adjusted high of the last 20 rows, all of them bars."""
    return load_features(spark, tables_dir, need={"rolling_high_20"}).select("symbol", "date", "rolling_high_20")


def ema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """20-row EMA of adjusted close, first-value seeded, decaying across gaps."""
    return load_features(spark, tables_dir, need={"ema20"}).select("symbol", "date", "ema20")


def rsi(spark: SparkSession, tables_dir: str) -> DataFrame:
    """14-row Wilder RSI of adjusted close."""
    return load_features(spark, tables_dir, need={"rsi14"}).select("symbol", "date", "rsi14")


def true_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily true range of the adjusted bar (not masked on gap rows)."""
    return load_features(spark, tables_dir, need={"tr"}).select("symbol", "date", "tr")


def atr(spark: SparkSession, tables_dir: str) -> DataFrame:
    """14-row Wilder average true range."""
    return load_features(spark, tables_dir, need={"atr14"}).select("symbol", "date", "atr14")


def indicator_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feature and warmed-up row counts per symbol plus a total row."""
    return indicator_summary(load_features(spark, tables_dir, need={"indicator_ready"}))


AS_OF_CUTOFF = dt.date(2024, 6, 28)


def features_as_of(spark: SparkSession, tables_dir: str, cutoff: dt.date = AS_OF_CUTOFF) -> DataFrame:
    """Indicators from stored bars dated on or before ``cutoff``: no look-ahead, and
    equal to the full-history values on those dates because every step looks back."""
    feats = load_features(spark, tables_dir, need={"indicator_ready"}, cutoff=cutoff)
    return feats.select("symbol", "date", "sma200", "ema20", "rsi14", "atr14", "indicator_ready")


# -- regime and trend --------------------------------------------------------

def regime_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per benchmark date with the regime state and the values deciding it."""
    return load_regime(spark, tables_dir)


def regime_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row counts of a regime run and benchmark date counts per state."""
    regime = load_regime(spark, tables_dir)
    rows = apply_regime(load_features(spark, tables_dir, need={"sma200"}), regime).agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_if("regime_known").alias("regime_known_rows"),
        F.count_if("regime_on").alias("regime_on_rows"),
    )
    dates = regime.agg(
        F.count(F.lit(1)).alias("benchmark_dates"),
        F.count_if("regime_known").alias("known_dates"),
        F.count_if("regime_on").alias("on_dates"),
    )
    # Both sides are single rows; scalar subqueries combine them without a join.
    return rows.select(
        "*",
        dates.select("benchmark_dates").scalar().alias("benchmark_dates"),
        dates.select("known_dates").scalar().alias("known_dates"),
        dates.select("on_dates").scalar().alias("on_dates"),
    )


def regime_spells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Consecutive benchmark dates in the same regime state."""
    return spells(load_regime(spark, tables_dir))


def trend_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row, trend-known, trend-eligible and eligible-in-regime counts."""
    features = load_features(spark, tables_dir, need={"sma200", "sma50"})
    df = trend_flags(apply_regime(features, load_regime(spark, tables_dir)))
    return df.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_if("trend_known").alias("trend_known_rows"),
        F.count_if("trend_eligible").alias("trend_eligible_rows"),
        F.count_if(F.col("trend_eligible") & F.col("regime_on")).alias("eligible_in_regime_rows"),
    )


def regime_uptrend_symbols(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Symbol-dates in an uptrend while the market regime is on, over the whole history.

    Needs only the two moving averages, so the plan stays in native code.
    """
    features = load_features(spark, tables_dir, need={"sma200", "sma50"})
    df = trend_flags(apply_regime(features, load_regime(spark, tables_dir)))
    return df.where(F.col("regime_on") & F.col("trend_eligible")).select(
        "symbol", "date", "adj_close", "sma200", "sma50"
    )


# -- signals -----------------------------------------------------------------

def pullback_setup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows where RSI dipped below 35 in the last five rows and the close is under EMA20."""
    df = setup_flags(load_features(spark, tables_dir))
    return df.where("is_setup").select("symbol", "date", "min_rsi", "adj_close", "ema20")


def entry_signal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Entries: setup on the previous row, RSI reclaims 45, close above EMA20, regime on, trend eligible."""
    return load_signals(spark, tables_dir).where("is_entry").select("symbol", "date", "rsi14", "adj_close", "ema20")


def rate_of_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    """63-row momentum of adjusted close on the aligned panel."""
    current = load_current_panel(spark, tables_dir, columns=["symbol", "date", "adj_close"])
    return add_roc(current, 63).select("symbol", "date", "roc63")


def entries_per_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Setups and entries per benchmark session, with the session's regime."""
    signals = load_signals(spark, tables_dir)
    counts = signals.groupBy("date").agg(
        F.count_if("is_setup").alias("setups"), F.count_if("is_entry").alias("entries")
    )
    sessions = load_regime(spark, tables_dir).select("date", "regime_on")
    return sessions.join(counts, "date", "left").select(
        "date",
        F.coalesce("setups", F.lit(0)).cast("long").alias("setups"),
        F.coalesce("entries", F.lit(0)).cast("long").alias("entries"),
        "regime_on",
    )


def rank_candidates(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` strongest entries of each date by 63-row rate of change."""
    entries = load_signals(spark, tables_dir).where("is_entry")
    return rank_top(entries, k).select("symbol", "date", "roc63", "rank")


def daily_signal_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per symbol, its latest real session with regime, trend, setup, entry and momentum."""
    signals = load_signals(spark, tables_dir).where(~F.coalesce(F.col("is_missing_bar"), F.lit(False)))
    state = F.struct("adj_close", "regime_on", "trend_eligible", "is_setup", "is_entry", "roc63")
    latest = signals.groupBy("symbol").agg(F.max("date").alias("date"), F.max_by(state, F.col("date")).alias("s"))
    return latest.select(
        "symbol", "date", "s.adj_close", "s.regime_on", "s.trend_eligible", "s.is_setup", "s.is_entry", "s.roc63"
    )


def signal_revisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Setups and entries that later pulls or corrections added or removed, day by day."""
    checkpoint_root(spark)
    return RV.signal_revisions(read_table(spark, tables_dir, "panel_bars"))
