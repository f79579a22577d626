"""Market regime, trend eligibility, pullback setups, entries and candidate ranking.

The regime is a date dimension derived from the benchmark's own feature rows.
Because every indicator window is partitioned by symbol, the benchmark's
features can be computed from its rows alone, so the regime branch reads only
the benchmark's rows (the symbol filter reaches the Parquet scan) instead of
forking the full feature plan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketbars.config import StrategyConfig
from marketbars.functions.windows import series_window, trailing
from marketbars.operators.indicators import gap_row


def regime_is_on() -> Column:
    """Whether the benchmark closes above its long average; false if either is unknown."""
    return F.coalesce(F.col("adj_close") > F.col("sma200"), F.lit(False))


def regime_table(benchmark_features: DataFrame) -> DataFrame:
    """One row per benchmark feature row: values deciding the regime and its state.

    ``regime_known``: adj_close and sma200 both non-null; ``regime_on``: known and
    adj_close > sma200 (strict). Gap rows have null values and both flags false.
    """
    known = F.col("adj_close").isNotNull() & F.col("sma200").isNotNull()
    return benchmark_features.select(
        "date",
        F.col("adj_close").alias("benchmark_adj_close"),
        F.col("sma200").alias("benchmark_sma200"),
        known.alias("regime_known"),
        regime_is_on().alias("regime_on"),
    )


def apply_regime(features: DataFrame, regime: DataFrame, benchmark_symbol: str = "SPY") -> DataFrame:
    """Left-join the regime of each row's date; dates the benchmark lacks get both
    flags false and null benchmark values (no carry-forward)."""
    joined = features.join(regime, "date", "left")
    return joined.withColumns(
        {
            "regime_known": F.coalesce(F.col("regime_known"), F.lit(False)),
            "regime_on": F.coalesce(F.col("regime_on"), F.lit(False)),
            "regime_benchmark_symbol": F.lit(benchmark_symbol),
        }
    )


def trend_flags(df: DataFrame) -> DataFrame:
    """``trend_known``: adj_close, sma200, sma50 non-null; ``trend_eligible``: known,
    adj_close > sma200 and sma50 > sma200. Regime and readiness are ignored."""
    known = F.col("adj_close").isNotNull() & F.col("sma200").isNotNull() & F.col("sma50").isNotNull()
    eligible = known & (F.col("adj_close") > F.col("sma200")) & (F.col("sma50") > F.col("sma200"))
    return df.withColumns({"trend_known": known, "trend_eligible": eligible})


def setup_flags(features: DataFrame, cfg: StrategyConfig | None = None) -> DataFrame:
    """Add ``min_rsi`` (least non-null rsi14 of the lookback rows ending here) and
    ``is_setup``: min_rsi < rsi_below and adj_close < ema20; never on gap rows."""
    cfg = cfg or StrategyConfig()
    min_rsi = F.min("rsi14").over(trailing(cfg.setup_lookback))
    df = features.withColumn("min_rsi", min_rsi)
    setup = (F.col("min_rsi") < cfg.rsi_below) & (F.col("adj_close") < F.col("ema20")) & ~gap_row()
    return df.withColumn("is_setup", F.coalesce(setup, F.lit(False)))


def entry_flags(signals: DataFrame, cfg: StrategyConfig | None = None) -> DataFrame:
    """Add ``is_entry``: the previous row of the symbol (any row) was a setup, and today
    rsi14 >= rsi_reclaim, adj_close > ema20, regime on and trend eligible.

    Needs ``is_setup``, ``regime_on`` and ``trend_eligible``.
    """
    cfg = cfg or StrategyConfig()
    prev_setup = F.lag("is_setup").over(series_window())
    entry = (
        prev_setup
        & (F.col("rsi14") >= cfg.rsi_reclaim)
        & (F.col("adj_close") > F.col("ema20"))
        & F.col("regime_on")
        & F.col("trend_eligible")
    )
    return signals.withColumn("is_entry", F.coalesce(entry, F.lit(False)))


def rate_of_change(df: DataFrame, n: int = 63, name: str = "roc63") -> DataFrame:
    """``adj_close / adj_close n rows earlier - 1``; null when either is null, the
    earlier value is zero, or fewer than ``n`` earlier rows exist."""
    earlier = F.lag("adj_close", n).over(series_window())
    return df.withColumn(name, F.try_divide(F.col("adj_close"), earlier) - 1.0)


def rank_candidates(entries: DataFrame, k: int = 10, score: str = "roc63", within: Sequence[str] = ()) -> DataFrame:
    """Keep the ``k`` best entries per date (and ``within`` columns) by ``score`` descending, nulls last, ties by
    symbol. ``row_number() <= k`` is planned as a group limit, so each task keeps at
    most ``k`` rows per date before the shuffle."""
    w = Window.partitionBy(*within, "date").orderBy(F.col(score).desc_nulls_last(), F.col("symbol").asc())
    ranked = entries.withColumn("rank", F.row_number().over(w).cast("int"))
    return ranked.where(F.col("rank") <= k)


def regime_state() -> Column:
    """'on', 'off' (known and not on) or 'unknown'."""
    return (
        F.when(F.col("regime_on"), F.lit("on"))
        .when(F.col("regime_known"), F.lit("off"))
        .otherwise(F.lit("unknown"))
    )


def regime_spells(regime: DataFrame) -> DataFrame:
    """Maximal stretches of consecutive benchmark dates in the same state.

    The benchmark is one series bounded by the number of sessions, so the global
    date order runs in a single task on a few thousand rows.
    """
    w = Window.orderBy("date")
    df = regime.select("date", regime_state().alias("state"))
    df = df.withColumn("_changed", F.coalesce(F.lag("state").over(w) != F.col("state"), F.lit(True)))
    df = df.withColumn("_spell", F.sum(F.col("_changed").cast("long")).over(w.rowsBetween(Window.unboundedPreceding, 0)))
    return (
        df.groupBy("_spell", "state")
        .agg(F.min("date").alias("start_date"), F.max("date").alias("end_date"), F.count(F.lit(1)).alias("sessions"))
        .select("start_date", "end_date", "state", "sessions")
    )
