"""Signal outcomes: next-open fills, first exits, costs and the trade log.

Sessions are a symbol's real rows (gap rows skipped) numbered in date order.
Each fill looks at most ``time_limit`` sessions ahead, so a fill expands into a
fixed number of candidate sessions with ``sequence`` and meets them through an
equi-join on ``(symbol, session_no)``: no range join, and the work per fill
is bounded by the time limit.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketbars.config import StrategyConfig
from marketbars.functions.ratios import safe_ratio

EXIT_REASONS = ["stop", "target", "ema", "time"]


def real_sessions(features: DataFrame) -> DataFrame:
    """Real rows per symbol with ``session_no`` and the next real row's date and
    adjusted open (``open * adj_close/close``, 1.0 when undefined)."""
    real = features.where(~F.coalesce(F.col("is_missing_bar"), F.lit(False)))
    w = Window.partitionBy("symbol").orderBy("date")
    adj_open = F.col("open") * safe_ratio("adj_close", "close")
    return real.select(
        "symbol",
        "date",
        "adj_close",
        "ema20",
        F.row_number().over(w).alias("session_no"),
        F.lead("date").over(w).alias("next_date"),
        F.lead(adj_open).over(w).alias("next_open"),
    )


def next_open_fill(candidates: DataFrame, sessions: DataFrame) -> DataFrame:
    """Fill each candidate ``(symbol, date)`` at the next real session's adjusted open.

    Candidates are entry rows, which always carry indicators and so are real
    rows; their next real row is the following session. No later bar means no fill.
    """
    s = sessions.select("symbol", "date", F.col("next_date").alias("fill_date"), F.col("next_open").alias("fill_price"))
    return candidates.select("symbol", "date").join(s, ["symbol", "date"], "left").select(
        "symbol", F.col("date").alias("signal_date"), "fill_date", "fill_price"
    )


def first_exit(fills: DataFrame, sessions: DataFrame, cfg: StrategyConfig | None = None) -> DataFrame:
    """First exit of each filled entry and its next-open exit fill.

    On session ``s`` (the fill row is session 1) with ``c = adj_close``: stop if
    ``c <= entry*(1-stop)``, target (when enabled) if ``c >= entry*(1+target)``,
    ema if ``c < ema20``, time if ``s = time_limit``. Same-session precedence is
    stop, target, ema, time. Every exit column is null when no rule fired yet
    or when no later real row exists to fill the exit.
    """
    cfg = cfg or StrategyConfig()
    filled = fills.where(F.col("fill_price").isNotNull())
    fill_no = sessions.select("symbol", F.col("date").alias("fill_date"), F.col("session_no").alias("_fill_no"))
    base = filled.join(fill_no, ["symbol", "fill_date"])
    expanded = base.select(
        "symbol", "signal_date", "fill_price", "_fill_no",
        F.explode(F.sequence(F.lit(0), F.lit(cfg.time_limit - 1))).alias("_offset"),
    ).withColumn("session_no", F.col("_fill_no") + F.col("_offset"))
    joined = expanded.join(sessions, ["symbol", "session_no"])
    c, entry = F.col("adj_close"), F.col("fill_price")
    s = F.col("_offset") + 1
    code = F.when(c <= entry * (1.0 - cfg.stop_loss), F.lit(1))
    if cfg.use_take_profit:
        code = code.when(c >= entry * (1.0 + cfg.take_profit), F.lit(2))
    code = code.when(c < F.col("ema20"), F.lit(3)).when(s == cfg.time_limit, F.lit(4))
    hits = joined.select("symbol", "signal_date", s.alias("s"), code.alias("code"), "date", "next_date", "next_open").where(
        F.col("code").isNotNull()
    )
    first = hits.groupBy("symbol", "signal_date").agg(
        F.min(F.struct("s", "code", "date", "next_date", "next_open")).alias("_x")
    )
    reason = F.lit(None).cast("string")
    for i, name in enumerate(EXIT_REASONS, start=1):
        reason = F.when(F.col("_x.code") == i, F.lit(name)).otherwise(reason)
    # An exit exists only once it can be filled: a rule firing on the last real
    # row leaves every exit column null and the trade open.
    filled_exit = F.col("_x.next_date").isNotNull()
    return filled.select("symbol", "signal_date").join(first, ["symbol", "signal_date"], "left").select(
        "symbol",
        "signal_date",
        F.when(filled_exit, F.col("_x.date")).alias("exit_signal_date"),
        F.when(filled_exit, reason).alias("exit_reason"),
        F.col("_x.next_date").alias("exit_date"),
        F.when(filled_exit, F.col("_x.next_open")).alias("exit_price"),
        F.when(filled_exit, F.col("_x.s").cast("int")).alias("sessions_held"),
    )


def apply_costs(exits: DataFrame, fills: DataFrame, cfg: StrategyConfig | None = None) -> DataFrame:
    """Slippage on both legs and a per-leg commission against a fixed notional.

    Returns on a fill price of zero are null.
    """
    cfg = cfg or StrategyConfig()
    s = cfg.slippage_bps / 10000.0
    df = exits.where(F.col("exit_price").isNotNull()).join(fills, ["symbol", "signal_date"])
    buy = F.col("fill_price") * (1.0 + s)
    sell = F.col("exit_price") * (1.0 - s)
    return df.select(
        "symbol",
        "signal_date",
        buy.alias("buy_price"),
        sell.alias("sell_price"),
        (F.try_divide("exit_price", "fill_price") - 1.0).alias("gross_return"),
        (F.try_divide(sell, buy) - 1.0 - 2.0 * cfg.commission / cfg.notional).alias("net_return"),
    )


def trade_log(candidates: DataFrame, fills: DataFrame, exits: DataFrame, costs: DataFrame) -> DataFrame:
    """One row per selected signal with entry, exit, reason, holding time, net return
    and status (``unfilled``, ``open`` or ``closed``). No cap on concurrent positions
    is applied: this is a study of signal outcomes, not a cash-accounted backtest."""
    df = (
        candidates.select("symbol", F.col("date").alias("signal_date"))
        .join(fills, ["symbol", "signal_date"], "left")
        .join(exits, ["symbol", "signal_date"], "left")
        .join(costs.select("symbol", "signal_date", "net_return"), ["symbol", "signal_date"], "left")
    )
    status = (
        F.when(F.col("fill_price").isNull(), F.lit("unfilled"))
        .when(F.col("exit_price").isNull(), F.lit("open"))
        .otherwise(F.lit("closed"))
    )
    return df.select(
        "symbol",
        "signal_date",
        F.col("fill_date").alias("entry_date"),
        F.col("fill_price").alias("entry_price"),
        "exit_date",
        "exit_price",
        "exit_reason",
        "sessions_held",
        "net_return",
        status.alias("status"),
    )
