"""Equity curve and curve metrics against a plain-Python loop over made-up trades."""

from __future__ import annotations

import datetime as dt
import math

import pytest

from marketbars.config import StrategyConfig
from marketbars.operators import portfolio as PF

D = [dt.date(2026, 3, 2) + dt.timedelta(days=i) for i in range(10)]
TRADES_DDL = (
    "symbol string, signal_date date, entry_date date, entry_price double, exit_date date, exit_price double, "
    "exit_reason string, sessions_held int, net_return double, status string"
)
# Made-up trades: a closed one, an open one, two overlapping with a third so the
# weight cap binds, and an unfilled signal that is never held.
TRADES = [
    ("AAA", D[0], D[1], 10.0, D[4], 12.0, "ema", 3, 0.2, "closed"),
    ("BBB", D[1], D[2], 20.0, None, None, None, None, None, "open"),
    ("CCC", D[2], D[3], 5.0, D[6], 4.5, "stop", 3, -0.1, "closed"),
    ("AAA", D[5], D[6], 11.0, D[8], 11.5, "time", 2, 0.04, "closed"),
    ("DDD", D[3], None, None, None, None, None, None, None, "unfilled"),
]
# Adjusted closes; None is a gap day for that symbol.
MARKS = {
    "AAA": [10.0, 10.5, None, 11.0, 11.5, 11.2, 11.1, 11.4, 11.3, 11.6],
    "BBB": [19.0, 19.5, 20.5, 21.0, 20.0, None, 22.0, 21.5, 23.0, 22.5],
    "CCC": [5.0, 5.1, 5.2, 5.3, 4.9, 4.8, 4.4, 4.5, 4.6, 4.7],
}


def brute_force(max_positions):
    """Walk the sessions: hold each filled trade from entry until the day before exit,
    mark to the last known close, add the exit leg on the exit date."""
    filled = [t for t in TRADES if t[9] in ("open", "closed")]
    state = {}
    rows = []
    for i, d in enumerate(D):
        held = [t for t in filled if t[2] <= d and (t[4] is None or d < t[4])]
        weight = 1.0 / max(max_positions, len(held)) if held else 0.0
        r = 0.0
        for t in filled:
            key = (t[0], t[1])
            if t[4] == d and key in state:
                mark, w = state[key]
                r += w * (t[5] / mark - 1.0)
        for t in held:
            key = (t[0], t[1])
            prev = state[key][0] if key in state else t[3]
            close = MARKS[t[0]][i]
            mark = close if close is not None else prev
            r += weight * (mark / prev - 1.0)
            state[key] = (mark, weight)
        rows.append((d, len(held), weight * len(held), r))
    out, equity, peak = [], 1.0, 1.0
    for d, n, invested, r in rows:
        equity *= 1.0 + r
        peak = max(peak, equity)
        out.append({"date": d, "positions": n, "invested_weight": invested, "portfolio_return": r,
                    "equity": equity, "drawdown": equity / peak - 1.0})
    return out


def spark_curve(spark, cfg):
    trades = spark.createDataFrame(TRADES, TRADES_DDL)
    sessions = PF.numbered_sessions(spark.createDataFrame([(d,) for d in D], "date date"))
    marks = spark.createDataFrame(
        [(s, D[i], v) for s, vs in MARKS.items() for i, v in enumerate(vs)], "symbol string, date date, adj_close double"
    )
    held = PF.holdings(trades, sessions, cfg)
    return PF.equity_curve(PF.position_returns(held, trades, marks, sessions), held, sessions.select("date"))


@pytest.mark.parametrize("max_positions", [2, 10])
def test_equity_curve_matches_loop(spark, max_positions):
    cfg = StrategyConfig(max_positions=max_positions)
    got = sorted((r.asDict() for r in spark_curve(spark, cfg).collect()), key=lambda r: r["date"])
    want = brute_force(max_positions)
    assert [r["date"] for r in got] == D
    for g, w in zip(got, want):
        assert g["positions"] == w["positions"]
        for c in ("invested_weight", "portfolio_return", "equity", "drawdown"):
            assert g[c] == pytest.approx(w[c], abs=1e-12), (g["date"], c)


def test_curve_metrics_match_loop(spark):
    cfg = StrategyConfig(max_positions=2)
    got = PF.curve_metrics(spark_curve(spark, cfg), 252).first().asDict()
    want = brute_force(2)
    rets = [r["portfolio_return"] for r in want]
    n = len(rets)
    mean = sum(rets) / n
    sd = math.sqrt(sum((x - mean) ** 2 for x in rets) / (n - 1))
    last = want[-1]["equity"]
    assert got["total_return"] == pytest.approx(last - 1.0, abs=1e-12)
    assert got["cagr"] == pytest.approx(last ** (252 / n) - 1.0, rel=1e-9)
    assert got["max_drawdown"] == pytest.approx(min(r["drawdown"] for r in want), abs=1e-12)
    assert got["sharpe"] == pytest.approx(mean / sd * math.sqrt(252), rel=1e-9)
    assert got["exposure"] == pytest.approx(sum(r["invested_weight"] for r in want) / n, abs=1e-12)


@pytest.mark.parametrize("absent", [1, 2, 4])
def test_trades_are_held_when_the_benchmark_lacks_a_date(spark, absent):
    """Entry on day 1, exit on day 4: a missing session moves each to the next one there is."""
    days = [d for i, d in enumerate(D[:7]) if i != absent]
    sessions = PF.numbered_sessions(spark.createDataFrame([(d,) for d in days], "date date"))
    trades = spark.createDataFrame(TRADES[:1], TRADES_DDL)
    held = PF.holdings(trades, sessions)
    assert sorted(r["date"] for r in held.collect()) == [d for d in days if D[1] <= d < D[4]]
    changes = {r["change"]: r["date"] for r in PF.holding_changes(held, sessions).collect()}
    left = min(d for d in days if d >= D[4])
    assert changes == {"added": min(d for d in days if d >= D[1]), "removed": left}
    marks = spark.createDataFrame([("AAA", d, 10.0) for d in days], "symbol string, date date, adj_close double")
    returns = {r["date"]: r["ret"] for r in PF.position_returns(held, trades, marks, sessions).collect()}
    assert returns[left] == pytest.approx(0.2)
