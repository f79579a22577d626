"""Jobs over the specified pullback strategy: candidates, fills, exits, costs,
the trade log and portfolio views. Each takes ``(spark, tables_dir)``.

The signal frame feeds several branches (candidates, sessions, marks), so it is
computed once and checkpointed into the shared checkpoint folder; every branch
then reads that copy instead of re-running the indicator pass. The numbered
real sessions, which fills, exits and holdings all join, are checkpointed the
same way.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketbars.config import StrategyConfig
from marketbars.operators import portfolio as PF
from marketbars.operators import research as RS
from marketbars.operators import sizing as SZ
from marketbars.operators import trades as TR
from marketbars.operators.signals import rank_candidates as rank_top
from marketbars.operators.universe import sector_members
from marketbars.plans.panel_jobs import load_regime, load_signals
from marketbars.session import checkpoint_root, run_folder
from marketbars.sources.layers import append_layer, read_layer
from marketbars.sources.reports import new_run_id
from marketbars.sources.tables import read_table

SIGNAL_COLUMNS = [
    "symbol", "date", "open", "close", "adj_close", "is_missing_bar", "ema20", "rsi14", "atr14",
    "regime_on", "trend_eligible", "is_setup", "is_entry", "roc63",
]


@dataclass
class StrategyRun:
    """The strategy's intermediate tables, all lazy over one checkpointed signal frame."""

    signals: DataFrame
    sessions: DataFrame
    candidates: DataFrame
    fills: DataFrame
    exits: DataFrame
    costs: DataFrame
    trades: DataFrame
    bench_sessions: DataFrame
    cfg: StrategyConfig


def run_strategy(spark: SparkSession, tables_dir: str, cfg: StrategyConfig | None = None) -> StrategyRun:
    cfg = cfg or StrategyConfig()
    checkpoint_root(spark)
    signals = load_signals(spark, tables_dir, cfg).select(*SIGNAL_COLUMNS).checkpoint(eager=True)
    # Fills, exits and holdings all meet the numbered real sessions; one copy keeps
    # each branch from re-running the per-symbol window and its shuffle.
    sessions = TR.real_sessions(signals).checkpoint(eager=True)
    candidates = rank_top(signals.where("is_entry"), cfg.max_new_signals)
    fills = TR.next_open_fill(candidates, sessions)
    exits = TR.first_exit(fills, sessions, cfg)
    costs = TR.apply_costs(exits, fills, cfg)
    trades = TR.trade_log(candidates, fills, exits, costs)
    bench = PF.numbered_sessions(load_regime(spark, tables_dir, cfg.benchmark_symbol))
    return StrategyRun(signals, sessions, candidates, fills, exits, costs, trades, bench, cfg)


def next_open_fill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each selected signal filled at the next real session's adjusted open."""
    return run_strategy(spark, tables_dir).fills


def first_exit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First exit by stop, target, EMA break or time limit, with its next-open fill."""
    return run_strategy(spark, tables_dir).exits


def apply_costs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gross and net returns of closed trades after slippage and commission."""
    return run_strategy(spark, tables_dir).costs


def write_trade_log(trades: DataFrame, table: str, run_id: str | None = None) -> DataFrame:
    """Append one run of the trade log to ``table`` as its own ``run_id`` partition and
    return that run's rows read back. Earlier runs stay in the table untouched."""
    run = new_run_id(run_id)
    append_layer(trades.withColumn("run_id", F.lit(run)), table, ["run_id"])
    stored = read_layer(trades.sparkSession, table, trades.schema, ["run_id"])
    return stored.where(F.col("run_id") == run).drop("run_id")


def trade_log(spark: SparkSession, tables_dir: str, table: str | None = None) -> DataFrame:
    """One row per selected signal with its outcome and status, written to the trade
    log table (``table``, by default a new folder below the shared checkpoint folder)."""
    path = table or f"{run_folder(spark, 'trade_log')}/trades"
    return write_trade_log(run_strategy(spark, tables_dir).trades, path)


def signal_outcomes_by_reason(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Closed trades per exit reason: count, win rate, mean net return and mean
    sessions held, to tune the stop, the target and the time limit."""
    return PF.outcomes_by_reason(run_strategy(spark, tables_dir).trades)


def holdings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dated snapshots of held trades with weights and the cash share."""
    run = run_strategy(spark, tables_dir)
    held = PF.holdings(run.trades, run.bench_sessions, run.cfg)
    return held.drop("session_no")


def equal_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Positions, equal weight and cash share per date with a holding."""
    run = run_strategy(spark, tables_dir)
    return PF.equal_weights(PF.holdings(run.trades, run.bench_sessions, run.cfg))


def holding_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Additions, removals and weight changes between consecutive sessions."""
    run = run_strategy(spark, tables_dir)
    return PF.holding_changes(PF.holdings(run.trades, run.bench_sessions, run.cfg), run.bench_sessions)


def _curve(run: StrategyRun) -> DataFrame:
    held = PF.holdings(run.trades, run.bench_sessions, run.cfg)
    marks = run.signals.select("symbol", "date", "adj_close")
    returns = PF.position_returns(held, run.trades, marks, run.bench_sessions)
    return PF.equity_curve(returns, held, run.bench_sessions.select("date"))


def equity_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily equity and drawdown of the held signal trades."""
    return _curve(run_strategy(spark, tables_dir))


def curve_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total return, CAGR, maximum drawdown, Sharpe and exposure of the equity curve."""
    run = run_strategy(spark, tables_dir)
    return PF.curve_metrics(_curve(run), run.cfg.sessions_per_year)


def trade_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Win rate, profit factor, mean holding period and trades per year."""
    run = run_strategy(spark, tables_dir)
    return PF.trade_metrics(run.trades, run.bench_sessions, run.cfg.sessions_per_year)


def atr_position_sizes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Held positions sized so that each carries similar risk, capped and without leverage."""
    run = run_strategy(spark, tables_dir)
    return SZ.risk_weights(PF.holdings(run.trades, run.bench_sessions, run.cfg), run.signals, run.cfg)


def volatility_target(spark: SparkSession, tables_dir: str, table: str | None = None) -> DataFrame:
    """The scale that brings each date's holdings to the target volatility. The scaled weight of
    every held trade is written to ``table``, by default a new folder below the shared checkpoint folder."""
    run = run_strategy(spark, tables_dir)
    held = PF.holdings(run.trades, run.bench_sessions, run.cfg).checkpoint(eager=True)
    scales = SZ.volatility_scale(held, run.signals, run.bench_sessions, run.cfg).checkpoint(eager=True)
    weights = held.join(scales.select("date", "scale"), "date").withColumn("scaled_weight", F.col("weight") * F.col("scale"))
    append_layer(weights.drop("session_no", "cash_share"), table or f"{run_folder(spark, 'volatility_target')}/weights", [])
    return scales


# -- studies of the signals ----------------------------------------------------

def sector_strength(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sectors ranked by momentum on every session, with their uptrends and entries."""
    members = sector_members(read_table(spark, tables_dir, "ticker_lines"))
    return RS.sector_strength(load_signals(spark, tables_dir), members)


def signal_forward_returns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Returns after entries, setups and ordinary days over two to eight weeks, by market regime."""
    cfg = StrategyConfig()
    return RS.forward_returns(load_signals(spark, tables_dir, cfg), benchmark=cfg.benchmark_symbol)


THRESHOLDS = [(below, reclaim) for below in (30, 35, 40) for reclaim in (45, 50)]


def walk_forward_validation(spark: SparkSession, tables_dir: str, table: str | None = None) -> DataFrame:
    """RSI thresholds chosen on trades closed before each year, and their trades of that year.

    The trades of every pair of thresholds are written to ``table``, by default a new folder below
    the shared checkpoint folder. Fills and exits don't depend on the thresholds: each
    symbol and date is followed once.
    """
    cfg = StrategyConfig()
    checkpoint_root(spark)
    signals = load_signals(spark, tables_dir, cfg).select(*SIGNAL_COLUMNS).checkpoint(eager=True)
    sessions = TR.real_sessions(signals).checkpoint(eager=True)
    pair = ["rsi_below", "rsi_reclaim"]
    entries = RS.threshold_entries(signals, THRESHOLDS, cfg)
    chosen = rank_top(entries, cfg.max_new_signals, within=pair).select(*pair, "symbol", "date").checkpoint(eager=True)
    candidates = chosen.select("symbol", "date").distinct()
    fills = TR.next_open_fill(candidates, sessions)
    exits = TR.first_exit(fills, sessions, cfg)
    trades = TR.trade_log(candidates, fills, exits, TR.apply_costs(exits, fills, cfg))
    every = chosen.withColumnRenamed("date", "signal_date").join(trades, ["symbol", "signal_date"])
    path = table or f"{run_folder(spark, 'walk_forward_validation')}/trades"
    append_layer(every, path, pair)
    stored = spark.read.schema(every.schema).parquet(path)
    years = load_regime(spark, tables_dir, cfg.benchmark_symbol).select(F.year("date").alias("test_year")).distinct()
    later = years.where(F.col("test_year") > years.select(F.min("test_year")).scalar())
    closed = stored.where((F.col("status") == "closed") & F.col("net_return").isNotNull())
    return RS.choose_on_past(closed, later, THRESHOLDS, (int(cfg.rsi_below), int(cfg.rsi_reclaim)))
