"""Current-version rules, regime, trend and entry scenarios on small panels (made-up values)."""

from __future__ import annotations

import datetime as dt

from marketbars.operators.panel import current_panel, stale_gap_versions
from marketbars.operators.signals import apply_regime, regime_table, trend_flags

PANEL_DDL = (
    "panel_row_id bigint, symbol string, date date, open double, high double, low double, close double, "
    "adj_close double, volume bigint, is_missing_bar boolean, pulled_at_utc timestamp, file_name string, row_no int"
)
D = dt.date(2026, 2, 10)


def stored(pid, symbol, close, pulled, file_name="f", row_no=1, gap=False, day=D):
    if gap:
        return (pid, symbol, day, None, None, None, None, None, None, True, pulled, file_name, row_no)
    return (pid, symbol, day, close * 0.98, close * 1.03, close * 0.96, close, close, 10 * pid, False, pulled, file_name, row_no)


def test_latest_pull_wins_whatever_the_file_order(spark):
    noon = dt.datetime(2026, 5, 4, 12)
    rows = [
        stored(1, "K9", 41.5, noon + dt.timedelta(days=3), "a", 2),
        stored(2, "K9", 40.0, noon, "z", 7),
        stored(3, "K9", 43.25, noon + dt.timedelta(hours=1), "m", 1),
        stored(4, "0700", 8.0, noon),
    ]
    cur = {r["symbol"]: r["close"] for r in current_panel(spark.createDataFrame(rows, PANEL_DDL)).collect()}
    assert cur == {"K9": 41.5, "0700": 8.0}


def test_null_pull_loses_so_a_filled_gap_shows(spark):
    rows = [
        stored(1, "AAA", 0.0, None, gap=True),
        stored(2, "AAA", 50.0, dt.datetime(2026, 2, 12)),
    ]
    panel = spark.createDataFrame(rows, PANEL_DDL)
    assert current_panel(panel).first()["close"] == 50.0
    assert current_panel(panel, nulls_win_pull=True).first()["is_missing_bar"] is True
    stale = stale_gap_versions(panel).first()
    assert stale["gap_wins_if_nulls_win"] is True and stale["bar_versions"] == 1


def test_tied_pull_goes_to_last_read(spark):
    t = dt.datetime(2026, 2, 10, 9)
    rows = [stored(1, "AAA", 100.0, t, "b", 1), stored(2, "AAA", 101.0, t, "a", 9)]
    assert current_panel(spark.createDataFrame(rows, PANEL_DDL)).first()["close"] == 100.0


FEATURES_DDL = "symbol string, date date, adj_close double, sma200 double, sma50 double"


def test_regime_needs_a_close_strictly_above_a_known_average(spark):
    cases = [(62.5, 62.4, True, True), (62.5, 62.5, True, False), (61.0, 62.5, True, False), (None, 62.5, False, False), (62.5, None, False, False)]
    days = [D + dt.timedelta(days=i) for i in range(len(cases))]
    bench = spark.createDataFrame([("SPY", d, close, mean, 1.0) for d, (close, mean, _, _) in zip(days, cases)], FEATURES_DDL)
    other = spark.createDataFrame([("K9", d, 3.0, 2.0, 1.0) for d in reversed(days)], FEATURES_DDL)
    out = apply_regime(other, regime_table(bench)).orderBy("date").collect()
    assert [(r["regime_known"], r["regime_on"]) for r in out] == [c[2:] for c in cases]


def test_date_missing_from_benchmark_is_off_without_carry_forward(spark):
    spy = spark.createDataFrame([("SPY", D, 100.0, 90.0, None)], FEATURES_DDL)
    aapl = spark.createDataFrame([("AAPL", D + dt.timedelta(days=1), 1.0, 1.0, 1.0)], FEATURES_DDL)
    row = apply_regime(aapl, regime_table(spy)).first()
    assert (row["regime_known"], row["regime_on"], row["benchmark_adj_close"]) == (False, False, None)


def test_trend_needs_close_and_short_average_above_the_long_one(spark):
    cases = [(9.0, 7.0, 8.0, True, True), (9.0, 8.0, 7.0, True, False), (7.5, 8.0, 8.5, True, False), (8.0, 7.0, 7.0, True, False), (9.0, 7.0, None, False, False)]
    rows = [("K9", D + dt.timedelta(days=i), close, long, short) for i, (close, long, short, _, _) in enumerate(cases)]
    out = trend_flags(spark.createDataFrame(rows, FEATURES_DDL)).orderBy("date").collect()
    assert [(r["trend_known"], r["trend_eligible"]) for r in out] == [c[3:] for c in cases]
