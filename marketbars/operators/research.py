"""Studies of the strategy's signals: sectors, forward returns, past-only choices of thresholds."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketbars.config import StrategyConfig
from marketbars.functions.windows import series_window, trailing
from marketbars.operators.indicators import gap_row
from marketbars.operators.signals import regime_state


def sector_strength(signals: DataFrame, members: DataFrame) -> DataFrame:
    """Sectors of each session ranked by the mean momentum of their members.

    ``members`` pairs a ``sector`` with each ``symbol`` in it; a symbol counts in all of its
    sectors. Rows without momentum are left out. Means are compared to 9 decimals and
    equal ones share a rank.
    """
    scored = signals.where(F.col("roc63").isNotNull()).select("symbol", "date", "roc63", "trend_eligible", "is_entry")
    sectors = scored.join(members, "symbol").groupBy("date", "sector").agg(
        F.count(F.lit(1)).alias("symbols"),
        F.avg("roc63").alias("mean_roc63"),
        F.count_if("trend_eligible").alias("uptrend_symbols"),
        F.count_if("is_entry").alias("entries"),
    )
    by_strength = Window.partitionBy("date").orderBy(F.round("mean_roc63", 9).desc())
    return sectors.withColumn("strength_rank", F.rank().over(by_strength))


HORIZONS = (10, 20, 40)


def forward_returns(signals: DataFrame, horizons: Sequence[int] = HORIZONS, benchmark: str = "SPY") -> DataFrame:
    """Returns over the rows that follow entries, setups and other days, in each market regime.

    ``excess`` is against the benchmark between the same two dates. Each row already
    carries the benchmark's close of its date, so one look ahead in the symbol's own
    series finds both later prices, without a join.
    """
    w = series_window()
    change = lambda c, n: F.try_divide(F.lead(c, n).over(w), F.col(c)) - 1.0
    ahead = [
        F.struct(F.lit(n).alias("horizon"), change("adj_close", n).alias("ret"), change("benchmark_adj_close", n).alias("benchmark_ret"))
        for n in horizons
    ]
    signal = F.when(F.col("is_entry"), "entry").when(F.col("is_setup"), "setup").otherwise("none")
    rows = signals.where(F.col("symbol") != benchmark).select(regime_state().alias("regime"), signal.alias("signal"), F.array(*ahead).alias("ahead"))
    rows = rows.select("regime", "signal", F.inline("ahead")).where(F.col("ret").isNotNull())
    return rows.groupBy("horizon", "regime", "signal").agg(
        F.count(F.lit(1)).alias("observations"),
        F.avg("ret").alias("mean_return"),
        F.avg((F.col("ret") > 0).cast("double")).alias("share_positive"),
        F.avg(F.col("ret") - F.col("benchmark_ret")).alias("mean_excess_return"),
    )


def threshold_entries(trends: DataFrame, thresholds: Sequence[tuple[int, int]], cfg: StrategyConfig) -> DataFrame:
    """The entries of every pair of thresholds (``rsi_below``, ``rsi_reclaim``), all from one pass over the series.

    ``trends`` are feature rows with regime, trend and momentum.
    """
    low = F.when((F.col("adj_close") < F.col("ema20")) & ~gap_row(), F.min("rsi14").over(trailing(cfg.setup_lookback)))
    before = trends.withColumn("_low", low).withColumn("_low_before", F.lag("_low").over(series_window()))
    ready = before.where((F.col("adj_close") > F.col("ema20")) & F.col("regime_on") & F.col("trend_eligible"))
    pairs = F.array(*[F.struct(F.lit(a).alias("rsi_below"), F.lit(b).alias("rsi_reclaim")) for a, b in thresholds])
    entries = ready.select("symbol", "date", "roc63", "rsi14", "_low_before", F.inline(pairs))
    return entries.where((F.col("_low_before") < F.col("rsi_below")) & (F.col("rsi14") >= F.col("rsi_reclaim"))).drop("rsi14", "_low_before")


def choose_on_past(trades: DataFrame, years: DataFrame, thresholds: Sequence[tuple[int, int]], default: tuple[int, int]) -> DataFrame:
    """For each ``test_year`` of ``years``, the thresholds with the best mean return of trades closed before it, and how they did in it.

    ``trades`` are closed trades (``rsi_below``, ``rsi_reclaim``, ``signal_date``, ``exit_date``,
    ``net_return``). They are summed up by year once; running totals then give every year its past.
    """
    pair = ["rsi_below", "rsi_reclaim"]
    closed = trades.groupBy(*pair, F.year("exit_date").alias("year")).agg(F.count(F.lit(1)).alias("n"), F.sum("net_return").alias("total"))
    sets = F.array(*[F.struct(F.lit(a).alias("rsi_below"), F.lit(b).alias("rsi_reclaim")) for a, b in thresholds])
    wanted = years.select(F.col("test_year").alias("year"), F.inline(sets)).withColumn("_test", F.lit(True))
    past = Window.partitionBy(*pair).orderBy("year").rangeBetween(Window.unboundedPreceding, -1)
    totals = wanted.join(closed, [*pair, "year"], "full").select(
        *pair, "year", "_test", F.coalesce(F.sum("n").over(past), F.lit(0)).alias("train_trades"), F.sum("total").over(past).alias("_total")
    )
    mean = F.try_divide("_total", "train_trades")
    is_default = ((F.col("rsi_below") == default[0]) & (F.col("rsi_reclaim") == default[1])).cast("double")
    # Without any trades so far the default wins; ties go to lower thresholds.
    order = F.struct(F.col("train_trades") > 0, F.coalesce(F.round(mean, 9), is_default), -F.col("rsi_below"), -F.col("rsi_reclaim"))
    best = totals.where("_test").groupBy("year").agg(F.max_by(F.struct(*pair, "train_trades", mean.alias("train_mean_return")), order).alias("best"))
    tested = trades.groupBy(*pair, F.year("signal_date").alias("year")).agg(
        F.count(F.lit(1)).alias("test_trades"),
        F.avg("net_return").alias("test_mean_return"),
        F.avg((F.col("net_return") > 0).cast("double")).alias("test_win_rate"),
    )
    return best.select("year", "best.*").join(tested, ["year", *pair], "left").select(
        F.col("year").alias("test_year"), *pair, "train_trades", "train_mean_return",
        F.coalesce("test_trades", F.lit(0)).cast("long").alias("test_trades"), "test_mean_return", "test_win_rate",
    )
