"""Portfolio views of the trade log: weights, holdings, changes, equity and metrics.

Holding dates are the benchmark's sessions, numbered once. A trade held from
its entry session up to the session before its exit expands into exactly the
sessions it is held (``sequence`` of session numbers and an equi-join back to
dates), so the work equals the size of the holdings table. The equity curve is
a running product over dates; it is aggregated to one row per date first, so
its single ordered window sees only as many rows as there are sessions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketbars.config import StrategyConfig


def numbered_sessions(dates: DataFrame) -> DataFrame:
    """Distinct session dates with a 1-based ``session_no`` in date order."""
    d = dates.select("date").distinct()
    return d.withColumn("session_no", F.row_number().over(Window.orderBy("date")))


def first_session_from(trades: DataFrame, sessions: DataFrame, column: str) -> DataFrame:
    """For each date in ``column``, the first session on or after it (``session_no``, ``session_date``).

    Both kinds of dates are merged and ordered: one row for each date, whatever the trades.
    """
    dates = trades.select(F.col(column).alias("date")).where("date is not null").distinct()
    merged = dates.join(sessions, "date", "full")
    following = Window.orderBy("date").rowsBetween(0, Window.unboundedFollowing)
    found = F.first(F.when(F.col("session_no").isNotNull(), F.struct("session_no", "date")), ignorenulls=True).over(following)
    return merged.select(F.col("date").alias(column), found.alias("_s")).select(column, "_s.session_no", F.col("_s.date").alias("session_date"))


def holdings(trades: DataFrame, sessions: DataFrame, cfg: StrategyConfig | None = None) -> DataFrame:
    """Each held trade on each date it is held, with its weight and the date's cash share.

    A trade with status open or closed is held on sessions ``d`` with
    ``entry_date <= d`` and (``exit_date`` null or ``d < exit_date``).
    """
    cfg = cfg or StrategyConfig()
    held = trades.where(F.col("status").isin("open", "closed"))
    last_no = sessions.select(F.max("session_no")).scalar()
    entry_no = first_session_from(held, sessions, "entry_date").select("entry_date", F.col("session_no").alias("_entry_no"))
    exit_no = first_session_from(held, sessions, "exit_date").select("exit_date", F.col("session_no").alias("_exit_no"))
    spans = held.join(entry_no, "entry_date").join(exit_no, "exit_date", "left")
    end_no = F.coalesce(F.col("_exit_no") - 1, last_no)  # open, or closed after the last session
    # sequence(a, b) counts down when b < a, so an empty span yields a null array
    # (no rows) instead.
    held_nos = F.when(end_no >= F.col("_entry_no"), F.sequence(F.col("_entry_no"), end_no))
    rows = spans.select(
        "symbol", "signal_date", "entry_date", "status", F.explode(held_nos).alias("session_no"),
    ).where(F.col("session_no") <= last_no)
    rows = rows.join(sessions, "session_no")
    per_date = Window.partitionBy("date")
    positions = F.count(F.lit(1)).over(per_date)
    weight = 1.0 / F.greatest(F.lit(cfg.max_positions), positions)
    return rows.select(
        "date", "symbol", "signal_date", "entry_date",
        weight.alias("weight"),
        "status",
        (1.0 - positions * weight).alias("cash_share"),
        "session_no",
    )


def equal_weights(held: DataFrame) -> DataFrame:
    """Per date with a holding: positions, equal weight and cash share."""
    return held.groupBy("date").agg(
        F.count(F.lit(1)).alias("positions"), F.first("weight").alias("weight"), F.first("cash_share").alias("cash_share")
    )


def holding_changes(held: DataFrame, sessions: DataFrame) -> DataFrame:
    """Additions, removals and weight changes between consecutive sessions."""
    cur = held.select("session_no", "symbol", "signal_date", F.col("weight").alias("new_weight"))
    prev = held.select((F.col("session_no") + 1).alias("session_no"), "symbol", "signal_date", F.col("weight").alias("old_weight"))
    both = cur.join(prev, ["session_no", "symbol", "signal_date"], "full").join(sessions, "session_no")
    change = (
        F.when(F.col("old_weight").isNull(), F.lit("added"))
        .when(F.col("new_weight").isNull(), F.lit("removed"))
        .when(F.col("old_weight") != F.col("new_weight"), F.lit("reweighted"))
    )
    return both.select("date", "symbol", "signal_date", change.alias("change"), "old_weight", "new_weight").where(
        F.col("change").isNotNull()
    )


def position_returns(held: DataFrame, trades: DataFrame, marks: DataFrame, sessions: DataFrame) -> DataFrame:
    """Daily return of each held trade: from the entry fill to the first close, then
    close to close (a gap day returns 0), plus the exit leg from the last close to
    the exit fill on the exit's session, at the last held weight. A return on a price of
    zero is null and counts as none."""
    t = trades.select("symbol", "signal_date", "entry_price", "exit_date", "exit_price")
    rows = held.select("date", "symbol", "signal_date", "weight").join(t, ["symbol", "signal_date"]).join(
        marks, ["symbol", "date"], "left"
    )
    w = Window.partitionBy("symbol", "signal_date").orderBy("date")
    mark = F.coalesce(F.last("adj_close", ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, 0)), F.col("entry_price"))
    rows = rows.withColumn("_mark", mark)
    rows = rows.withColumn("_prev", F.coalesce(F.lag("_mark").over(w), F.col("entry_price")))
    daily = rows.select("date", "symbol", "signal_date", "weight", (F.try_divide("_mark", "_prev") - 1.0).alias("ret"))
    last = rows.groupBy("symbol", "signal_date").agg(F.max_by(F.struct("_mark", "weight"), "date").alias("_l"))
    exits = (
        t.where(F.col("exit_price").isNotNull())
        .join(last, ["symbol", "signal_date"])
        .join(first_session_from(trades, sessions, "exit_date").where("session_no is not null"), "exit_date")
        .select(
            F.col("session_date").alias("date"), "symbol", "signal_date",
            F.col("_l.weight").alias("weight"),
            (F.try_divide("exit_price", "_l._mark") - 1.0).alias("ret"),
        )
    )
    return daily.unionByName(exits)


def equity_curve(returns: DataFrame, held: DataFrame, sessions: DataFrame) -> DataFrame:
    """Daily portfolio return, equity (start 1.0) and drawdown over all sessions;
    cash earns nothing and weights are rebalanced daily."""
    per_date = returns.groupBy("date").agg(F.sum(F.col("weight") * F.col("ret")).alias("portfolio_return"))
    invested = held.groupBy("date").agg(F.count(F.lit(1)).alias("positions"), F.sum("weight").alias("invested_weight"))
    df = sessions.join(per_date, "date", "left").join(invested, "date", "left").select(
        "date",
        F.coalesce("positions", F.lit(0)).cast("long").alias("positions"),
        F.coalesce("invested_weight", F.lit(0.0)).alias("invested_weight"),
        F.coalesce("portfolio_return", F.lit(0.0)).alias("portfolio_return"),
    )
    w = Window.orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    equity = F.exp(F.sum(F.log1p("portfolio_return")).over(w))
    df = df.withColumn("equity", equity)
    return df.withColumn("drawdown", F.col("equity") / F.max("equity").over(w) - 1.0)


def curve_metrics(curve: DataFrame, sessions_per_year: int = 252) -> DataFrame:
    """Total return, CAGR, maximum drawdown, annualized Sharpe (zero risk-free rate,
    sample deviation) and exposure (mean invested weight)."""
    agg = curve.agg(
        F.max_by("equity", "date").alias("_last"),
        F.count(F.lit(1)).alias("sessions"),
        F.min("drawdown").alias("max_drawdown"),
        F.avg("portfolio_return").alias("_mean"),
        F.stddev_samp("portfolio_return").alias("_sd"),
        F.avg("invested_weight").alias("exposure"),
    )
    years = F.col("sessions") / F.lit(float(sessions_per_year))
    return agg.select(
        (F.col("_last") - 1.0).alias("total_return"),
        F.when(years > 0, F.pow(F.col("_last"), 1.0 / years) - 1.0).alias("cagr"),
        "max_drawdown",
        (F.try_divide(F.col("_mean"), F.when(F.col("_sd") > 0, F.col("_sd"))) * F.sqrt(F.lit(float(sessions_per_year)))).alias("sharpe"),
        "exposure",
        "sessions",
    )


def trade_metrics(trades: DataFrame, sessions: DataFrame, sessions_per_year: int = 252) -> DataFrame:
    """Win rate, profit factor, mean holding period and trades per year of closed trades."""
    closed = trades.where(F.col("status") == "closed")
    r = F.col("net_return")
    agg = closed.agg(
        F.count(F.lit(1)).alias("closed_trades"),
        F.sum(F.when(r > 0, r)).alias("_wins"),
        F.sum(F.when(r < 0, r)).alias("_losses"),
        F.count_if(r > 0).alias("_n_wins"),
        F.avg("sessions_held").alias("mean_sessions_held"),
    )
    n_sessions = sessions.select(F.count(F.lit(1))).scalar()
    return agg.select(
        "closed_trades",
        F.when(F.col("closed_trades") > 0, F.col("_n_wins") / F.col("closed_trades")).alias("win_rate"),
        F.try_divide(F.coalesce(F.col("_wins"), F.lit(0.0)), F.abs(F.col("_losses"))).alias("profit_factor"),
        F.col("mean_sessions_held").cast("double"),
        F.try_divide(F.col("closed_trades").cast("double"), n_sessions / F.lit(float(sessions_per_year))).alias("trades_per_year"),
    )


def outcomes_by_reason(trades: DataFrame) -> DataFrame:
    """Per exit reason of closed trades: ``trades``, ``win_rate``, ``mean_net_return``
    and ``mean_sessions_held``. One small aggregate; partial aggregation runs map-side."""
    closed = trades.where(F.col("status") == "closed")
    r = F.col("net_return")
    return closed.groupBy("exit_reason").agg(
        F.count(F.lit(1)).alias("trades"),
        (F.count_if(r > 0) / F.count(F.lit(1))).alias("win_rate"),
        F.avg(r).alias("mean_net_return"),
        F.avg("sessions_held").cast("double").alias("mean_sessions_held"),
    )
