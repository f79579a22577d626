"""Studies of signals and position sizes against plain loops over small made-up series."""

from __future__ import annotations

import datetime as dt
import random
import statistics
from collections import defaultdict

import pytest

from marketbars.config import StrategyConfig
from marketbars.operators import research as RS
from marketbars.operators import sizing as SZ
from marketbars.operators.portfolio import numbered_sessions

D0 = dt.date(2025, 3, 3)
day = lambda i: D0 + dt.timedelta(days=i)
SIGNALS = (
    "symbol string, date date, adj_close double, benchmark_adj_close double, regime_known boolean, regime_on boolean, "
    "trend_eligible boolean, is_setup boolean, is_entry boolean, roc63 double"
)


@pytest.fixture(scope="module")
def signals(spark):
    """Forty sessions of four symbols with gaps, a price of zero, and dates that the benchmark lacks."""
    rng, rows = random.Random(8), []
    bench = [None if i in (5, 21) else rng.uniform(90, 110) for i in range(40)]
    for symbol in ("SPY", "A", "B", "C"):
        for i in range(40):
            close = bench[i] if symbol == "SPY" else None if rng.random() < 0.1 else 0.0 if rng.random() < 0.03 else rng.uniform(5, 9)
            known, roc = bench[i] is not None and i > 3, rng.choice([None, 0.25, -0.5, rng.uniform(-1, 1)])
            rows.append((symbol, day(i), close, bench[i], known, known and rng.random() < 0.5, rng.random() < 0.5, rng.random() < 0.3, rng.random() < 0.2, roc))
    return rows, spark.createDataFrame(rows, SIGNALS).repartition(3)


def test_forward_returns(signals):
    rows, frame = signals
    series, found = defaultdict(list), defaultdict(list)
    for r in rows:
        series[r[0]].append(r)
    for symbol in "ABC":
        for i, (_, _, close, bench, known, on, _, setup, entry, _) in enumerate(series[symbol]):
            for n in (2, 7):
                later = series[symbol][i + n] if i + n < 40 else (None,) * 4
                if close and later[2] is not None:
                    ret = later[2] / close - 1
                    excess = ret - (later[3] / bench - 1) if bench and later[3] is not None else None
                    found[n, "on" if on else "off" if known else "unknown", "entry" if entry else "setup" if setup else "none"].append((ret, excess))
    got = RS.forward_returns(frame, horizons=(2, 7)).collect()
    assert {(r.horizon, r.regime, r.signal) for r in got} == set(found)
    for r in got:
        rets, excess = zip(*found[r.horizon, r.regime, r.signal])
        excess = [x for x in excess if x is not None]
        assert (r.observations, r.share_positive) == (len(rets), pytest.approx(sum(x > 0 for x in rets) / len(rets)))
        assert r.mean_return == pytest.approx(statistics.fmean(rets))
        assert r.mean_excess_return == (pytest.approx(statistics.fmean(excess)) if excess else None)


def test_sector_strength_counts_a_symbol_in_each_of_its_sectors(spark, signals):
    rows, frame = signals
    members = [("Tech", "A"), ("Tech", "B"), ("Pharma", "B"), ("Mines", "C"), ("Banks", "C")]  # the last two always tie
    found = defaultdict(list)
    for r in rows:
        for sector, symbol in members:
            if symbol == r[0] and r[9] is not None:
                found[r[1], sector].append(r)
    mean = {k: statistics.fmean(r[9] for r in v) for k, v in found.items()}
    got = RS.sector_strength(frame, spark.createDataFrame(members, "sector string, symbol string")).collect()
    assert len(got) == len(found)
    for r in got:
        some = found[r.date, r.sector]
        assert (r.symbols, r.uptrend_symbols, r.entries) == (len(some), sum(x[6] for x in some), sum(x[8] for x in some))
        better = [s for (d, s), m in mean.items() if d == r.date and round(m, 9) > round(mean[d, r.sector], 9)]
        assert (r.mean_roc63, r.strength_rank) == (pytest.approx(mean[r.date, r.sector]), 1 + len(better))


def test_thresholds_are_chosen_on_earlier_trades_only(spark):
    rng = random.Random(2)
    pairs = [(30, 45), (30, 50), (35, 45)]
    trades = []
    for _ in range(60):
        signal = dt.date(rng.choice([2021, 2022, 2023]), rng.randint(1, 12), 9)
        trades.append((*rng.choice(pairs), signal, signal + dt.timedelta(days=40), rng.choice([0.1, -0.05, 0.02])))
    trades += [(30, 50, *t[2:]) for t in trades if t[:2] == (30, 45)]
    ddl = "rsi_below int, rsi_reclaim int, signal_date date, exit_date date, net_return double"
    years = spark.createDataFrame([(2021,), (2022,), (2023,), (2024,)], "test_year int")

    def choose(rows):
        return {r.test_year: tuple(r)[1:] for r in RS.choose_on_past(spark.createDataFrame(rows, ddl), years, pairs, (35, 45)).collect()}

    got = choose(trades)
    for year, row in got.items():
        past = {p: [t[4] for t in trades if t[:2] == p and t[3].year < year] for p in pairs}
        known = [p for p in pairs if past[p]]
        best = min(known, key=lambda p: (-round(statistics.fmean(past[p]), 9), p)) if known else (35, 45)
        test = [t[4] for t in trades if t[:2] == best and t[2].year == year]
        mean = lambda x: pytest.approx(statistics.fmean(x)) if x else None
        assert row == (*best, len(past[best]), mean(past[best]), len(test), mean(test), mean([float(x > 0) for x in test]))
    changed = [(*t[:4], -9.0 if t[3].year >= 2023 else t[4]) for t in trades]
    assert [choose(changed)[y][:4] for y in (2021, 2022, 2023)] == [got[y][:4] for y in (2021, 2022, 2023)]


def test_risk_weights_share_what_the_cap_cuts_off(spark):
    atr = [0.1, 0.2, 0.4, 0.5, 0.8, 1.0, 2.0, 3.0, 0.0, None, float("nan"), 0.9]
    held = [(day(k), f"S{i}", D0) for k, n in enumerate([12, 7, 3, 1]) for i in range(n)]
    features = spark.createDataFrame([(f"S{i}", D0, x, 10.0) for i, x in enumerate(atr)], "symbol string, date date, atr14 double, adj_close double")
    got = SZ.risk_weights(spark.createDataFrame(held, "date date, symbol string, signal_date date"), features).collect()
    for k, n in enumerate([12, 7, 3, 1]):
        risks = {f"S{i}": x / 10 for i, x in enumerate(atr[:n]) if x and x == x}
        low, high, total = 0.0, 10.0, min(min(1, n / 10), 0.15 * len(risks))
        for _ in range(100):  # the one c for which the weights add up
            c = (low + high) / 2
            low, high = (c, high) if sum(min(0.15, c / r) for r in risks.values()) < total else (low, c)
        rows = {r.symbol: r for r in got if r.date == day(k)}
        assert len(rows) == n
        for symbol, r in rows.items():
            assert r.weight == pytest.approx(min(0.15, high / risks[symbol]) if symbol in risks else 0, abs=1e-9)
            assert r.cash_share == pytest.approx(1 - total, abs=1e-8)


def test_volatility_of_todays_holdings_over_past_sessions(spark):
    rng = random.Random(4)
    prices = {s: [None if rng.random() < 0.2 else rng.uniform(5, 6) for _ in range(12)] for s in "AB"}
    held = [(day(9), 10, "A", 0.5), (day(9), 10, "A", 0.1), (day(9), 10, "B", 0.2), (day(11), 12, "B", 0.1)]
    frame = spark.createDataFrame(held, "date date, session_no int, symbol string, weight double")
    closes = spark.createDataFrame([(s, day(i), p) for s, row in prices.items() for i, p in enumerate(row)], "symbol string, date date, adj_close double")
    sessions = numbered_sessions(closes)
    got = {r.date: r for r in SZ.volatility_scale(frame, closes, sessions, StrategyConfig(volatility_sessions=6)).collect()}

    def known(symbol, i):
        return next((p for p in reversed(prices[symbol][: i + 1]) if p is not None), None)

    for today in (9, 11):
        some = [h for h in held if h[0] == day(today)]
        returns = []
        for t in range(today - 6, today):
            change = lambda s: known(s, t) / known(s, t - 1) - 1 if known(s, t) and known(s, t - 1) else 0
            returns.append(sum(w * change(s) for _, _, s, w in some))
        volatility, invested = statistics.stdev(returns) * 252**0.5, sum(h[3] for h in some)
        r = got[day(today)]
        assert (r.positions, r.invested, r.volatility) == (len(some), pytest.approx(invested), pytest.approx(volatility))
        assert r.scale == pytest.approx(min(0.1 / volatility, 1 / invested))
