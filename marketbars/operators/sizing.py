"""Sizes of held positions by risk: equal risk for each, and a target for the portfolio's volatility."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketbars.config import StrategyConfig
from marketbars.functions.ratios import is_finite
from marketbars.operators.calendar import symbol_session_grid


def risk_weights(held: DataFrame, features: DataFrame, cfg: StrategyConfig | None = None) -> DataFrame:
    """Weights in inverse proportion to each position's average true range on its signal date, none above the cap.

    What the cap cuts off goes to the others until all fit: every weight is the lesser of
    the cap and ``c / risk``, with one ``c`` for a date. In order of rising risk the capped
    positions come first, so the first position that fits below the cap gives ``c``.
    """
    cfg = cfg or StrategyConfig()
    risk = F.try_divide("atr14", "adj_close")
    known = features.select("symbol", F.col("date").alias("signal_date"), F.when(is_finite(risk) & (risk > 0), risk).alias("risk"))
    rows = held.select("date", "symbol", "signal_date").join(known, ["symbol", "signal_date"], "left").withColumn("_share", 1.0 / F.col("risk"))
    date = Window.partitionBy("date")
    rising = date.orderBy(F.col("risk").asc_nulls_last(), "symbol", "signal_date")
    invested = F.least(F.lit(1.0), F.count(F.lit(1)).over(date) / F.lit(float(cfg.max_positions)))
    left = invested - cfg.weight_cap * (F.row_number().over(rising) - 1)
    scale = F.try_divide(left, F.sum("_share").over(rising.rowsBetween(0, Window.unboundedFollowing)))
    rows = rows.withColumn("_scale", F.when(scale * F.col("_share") <= cfg.weight_cap, scale))
    scale = F.first("_scale", ignorenulls=True).over(rising.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    fitted = F.least(F.lit(cfg.weight_cap), scale * F.col("_share"))  # least() skips the null of a date where all are capped
    rows = rows.withColumn("weight", F.when(F.col("risk").isNull(), 0.0).otherwise(fitted))
    return rows.select("date", "symbol", "signal_date", "risk", "weight", F.round(1.0 - F.sum("weight").over(date), 9).alias("cash_share"))


def session_returns(prices: DataFrame, symbols: DataFrame, sessions: DataFrame) -> DataFrame:
    """``ret`` of each of ``symbols`` on each of ``sessions`` (``date``, ``session_no``), from its latest known prices.

    0 where a price isn't known yet, or the earlier one is zero.
    """
    grid = symbol_session_grid(symbols, sessions)
    series = grid.join(prices.join(symbols, "symbol", "left_semi"), ["symbol", "date"], "full")
    w = Window.partitionBy("symbol").orderBy("date")
    known = F.last("adj_close", ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, 0))
    on_sessions = series.withColumn("_known", known).where(F.col("session_no").isNotNull())
    ret = F.try_divide("_known", F.lag("_known").over(w)) - 1.0
    return on_sessions.select("symbol", "session_no", F.coalesce(ret, F.lit(0.0)).alias("ret"))


def volatility_scale(held: DataFrame, prices: DataFrame, sessions: DataFrame, cfg: StrategyConfig | None = None) -> DataFrame:
    """How far to scale each date's holdings to meet the target volatility, without leverage.

    The volatility is that of today's holdings over the sessions before today, so shared
    moves of the symbols count. Held positions are few, whatever the number of symbols.
    """
    cfg = cfg or StrategyConfig()
    returns = session_returns(prices.select("symbol", "date", "adj_close"), held.select("symbol").distinct(), sessions)
    per_symbol = held.groupBy("session_no", "symbol").agg(F.sum("weight").alias("weight"))
    back = F.explode(F.sequence(F.lit(1), F.lit(cfg.volatility_sessions)))
    past = per_symbol.select(F.col("session_no").alias("_today"), "symbol", "weight", back.alias("_back")).withColumn("session_no", F.col("_today") - F.col("_back"))
    portfolio = past.join(returns, ["symbol", "session_no"]).groupBy("_today", "session_no").agg(F.sum(F.col("weight") * F.col("ret")).alias("ret"))
    volatility = portfolio.groupBy("_today").agg((F.stddev_samp("ret") * F.sqrt(F.lit(float(cfg.sessions_per_year)))).alias("volatility"))
    totals = held.groupBy("date", "session_no").agg(F.count(F.lit(1)).alias("positions"), F.sum("weight").alias("invested"))
    no_leverage = F.try_divide(F.lit(1.0), F.col("invested"))
    scale = F.least(F.try_divide(F.lit(cfg.target_volatility), F.col("volatility")), no_leverage)
    return totals.join(volatility, F.col("session_no") == F.col("_today"), "left").select("date", "positions", "invested", "volatility", scale.alias("scale"))
