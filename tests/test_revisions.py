"""Signals as they became known, against a replay of every day; thresholds against the trade log."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from marketbars.config import StrategyConfig
from marketbars.operators.indicators import feature_layer
from marketbars.operators.panel import current_panel
from marketbars.operators.research import threshold_entries
from marketbars.operators.revisions import signal_revisions
from marketbars.operators.signals import apply_regime, entry_flags, rate_of_change, regime_table, setup_flags, trend_flags
from marketbars.plans.panel_jobs import load_signals
from marketbars.sources.tables import PANEL_BARS

D0 = dt.date(2024, 1, 1)
# Loose rules, so that short random series have many signals.
CFG = StrategyConfig(rsi_below=70, rsi_reclaim=30)


def signals_of(panel) -> set:
    features = feature_layer(current_panel(panel))
    flagged = trend_flags(apply_regime(features, regime_table(features.where("symbol = 'SPY'"))))
    rows = entry_flags(setup_flags(flagged, CFG), CFG).where("is_setup or is_entry").collect()
    return {(r.symbol, r.date, s) for r in rows for s in ("setup", "entry") if r[f"is_{s}"]}


def test_revisions_equal_a_replay_of_every_day(spark):
    rng, rows = random.Random(6), []
    closes = {s: [50.0] for s in ("SPY", "A", "B")}
    for series in closes.values():
        for _ in range(279):
            series.append(round(series[-1] * rng.uniform(0.975, 1.028), 2))
    pulls = {"SPY": [1, 4], "A": [1, 3], "B": [2]}  # January days; null: known from the start

    def add(symbol, i, close, pulled):
        bar = [close - 1, close + 1, close - 2, close, close, 100, False] if close else [None] * 6 + [True]
        stamp = pulled and dt.datetime(2025, 1, pulled, rng.randint(0, 23))
        rows.append((len(rows), symbol, D0 + dt.timedelta(days=i), *bar, stamp, f"f{pulled}", len(rows)))

    for symbol, days in pulls.items():
        for i, close in enumerate(closes[symbol]):
            if i in (5, 12):
                add(symbol, i, None, None)  # a gap row; some are filled later
            if i != 12:
                add(symbol, i, close, None if i % 50 == 7 else days[0])
            for later in days[1:]:
                if i > 225 and rng.random() < 0.7:
                    add(symbol, i, round(close * rng.uniform(0.9, 1.1), 2), later)
    panel = spark.createDataFrame(rows, PANEL_BARS).checkpoint()

    want, before, seen = set(), set(), spark.createDataFrame([], PANEL_BARS)
    for day in (1, 2, 3, 4):
        known = panel.where(F.col("pulled_at_utc").isNull() | (F.dayofmonth("pulled_at_utc") <= day))
        now = signals_of(known)
        bars = {(r.symbol, r.date) for r in seen.where("not is_missing_bar").select("symbol", "date").collect()}
        for some, change in ((now - before, "added"), (before - now, "removed")):
            want |= {(*s, dt.date(2025, 1, day), change, s[:2] in bars) for s in some}
        before, seen = now, known
    got = [tuple(r) for r in signal_revisions(panel, CFG).collect()]
    assert len(got) == len(set(got)) and set(got) == want
    assert {("entry", "removed"), ("entry", "added"), ("setup", "removed")} <= {(r[2], r[4]) for r in got}


def test_no_pull_times_give_no_revisions(spark):
    row = (1, "SPY", D0, 1.0, 1.0, 1.0, 1.0, 1.0, 1, False, None, "f", 1)
    assert signal_revisions(spark.createDataFrame([row], PANEL_BARS)).isEmpty()


def test_entries_of_one_pair_of_thresholds_equal_the_strategys(spark, tables_dir):
    cfg = StrategyConfig()
    signals = load_signals(spark, tables_dir).checkpoint()
    pairs = threshold_entries(signals, [(35, 45), (40, 50)], cfg)
    for below, reclaim in ((35, 45), (40, 50)):
        own = StrategyConfig(rsi_below=below, rsi_reclaim=reclaim)
        want = rate_of_change(entry_flags(setup_flags(signals.drop("min_rsi", "is_setup", "is_entry"), own), own)).where("is_entry")
        got = pairs.where((F.col("rsi_below") == below) & (F.col("rsi_reclaim") == reclaim))
        assert {(r.symbol, r.date) for r in got.collect()} == {(r.symbol, r.date) for r in want.collect()} != set()
