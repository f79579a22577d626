"""Upkeep of layers: compaction, adjusted history on one basis, snapshots, fallbacks, and prices of zero."""

from __future__ import annotations

import datetime as dt
import statistics
import tempfile

import pytest
from pyspark.sql import functions as F

from marketbars.operators import portfolio as PF
from marketbars.operators import trades as TR
from marketbars.operators.indicators import feature_layer
from marketbars.operators.panel import current_panel
from marketbars.operators.rebase import rebased
from marketbars.plans import compaction as C
from marketbars.plans import stages as S
from marketbars.sources.layers import replace_partitions
from marketbars.sources.tables import TICKER_LINES, read_table

scratch = lambda: tempfile.mkdtemp(prefix="marketbars-test-")
D = lambda i: dt.date(2025, 5, i)


def test_compaction_keeps_indicators_and_finds_nothing_the_second_time(spark, small_tables_dir, monkeypatch):
    panel = read_table(spark, small_tables_dir, "panel_bars")
    C.compact_panel(panel, base := scratch())
    compacted = C.read_compacted(spark, base)
    want = current_panel(panel).select(panel.columns)
    assert compacted.exceptAll(want).isEmpty() and compacted.count() == want.count() < panel.count()
    features = [feature_layer(current_panel(df)) for df in (panel, compacted)]
    assert features[0].exceptAll(features[1]).isEmpty()

    def stop(*args):
        raise RuntimeError("stopped")

    monkeypatch.setattr(C, "publish_version", stop)
    with pytest.raises(RuntimeError, match="stopped"):
        C.compact_panel(compacted.where("symbol = 'SPY'"), base)
    assert C.read_compacted(spark, base).count() == compacted.count()
    monkeypatch.undo()
    C.compact_panel(compacted, base)
    assert C.read_compacted(spark, base).count() == compacted.count()


def test_a_compaction_that_lost_rows_is_not_published(spark, small_tables_dir):
    panel = read_table(spark, small_tables_dir, "panel_bars")
    with pytest.raises(RuntimeError, match="don't match"):
        C.check_compacted(panel, current_panel(panel).where("symbol <> 'SPY'"))


def test_rebased_closes_follow_the_newest_run(spark):
    # Run 1 knows nothing of the later split; run 3 shares no date with run 2; day 9 has a factor of neither.
    factors = {1: {1: 1.0, 2: 1.0, 3: 0.98}, 2: {2: 0.5, 3: 0.48, 4: 0.5}, 3: {6: 0.8}}
    rows = [(run, "A", D(day), 10.0, 10 * f, True) for run, days in factors.items() for day, f in days.items()]
    rows += [(1, "A", D(5), 10.0, 10.0, False), (3, "A", D(9), -4.0, -4.0, False), (1, "B", D(1), 7.0, 7.0, False), (1, "A", D(1), 0.0, 3.0, True)]
    data = [(i, *r, dt.datetime(2025, 6, r[0]), "f", i) for i, r in enumerate(rows)]
    ddl = "row_id long, run_id long, symbol string, date date, close double, adj_close double, from_adjusted_feed boolean, pulled_at_utc timestamp, file_name string, row_no int"
    got = {r.row_id: r for r in rebased(spark.createDataFrame(data, ddl)).collect()}
    step = statistics.median([0.5 / 1.0, 0.48 / 0.98])
    want = {1: 1.0 * step, 2: 0.5, 3: 0.48, 4: 0.5, 5: 0.5, 6: 0.8, 9: 0.8}
    assert len(got) == len(rows)
    for i, (_, symbol, date, close, _, _) in enumerate(rows):
        factor = want[date.day] if symbol == "A" else 1.0
        assert (got[i].factor, got[i].rebased_close) == (pytest.approx(factor), pytest.approx(close * factor))


def test_snapshot_gives_back_tickers_as_they_were(spark):
    entries = ['["good", "two\\nlines", "a \\"quoted\\" one", "back\\\\slash", "comma,d"]']
    lines = spark.createDataFrame([(1, "l.json", "json", "base", 1, entries[0])], TICKER_LINES)
    rows = S.write_universe_snapshot(spark, lines, f"{scratch()}/snapshot").collect()
    assert {r.ticker for r in rows} == {"GOOD", "TWO\nLINES", 'A "QUOTED" ONE', "BACK\\SLASH", "COMMA,D"}
    assert sorted(r.ordinal for r in rows if r.section == "reject") == [1, 2, 3, 4]


@pytest.mark.parametrize("per_symbol", [False, True])
def test_trend_stage_falls_back_to_features(spark, per_symbol):
    ddl = "symbol string, date date, adj_close double, sma50 double, sma200 double, pulled_at_utc timestamp"
    layout = S.Layout(scratch())
    rows = spark.createDataFrame([(s, D(1), 9.0, 8.0, 7.0, None) for s in ("A", "B")], ddl)
    replace_partitions(rows, layout.features, ["symbol"])
    replace_partitions(rows.where("symbol = 'B'").withColumn("regime_on", F.lit(True)), layout.regime, ["symbol"])
    cfg = S.TrendConfig(per_symbol_fallback=per_symbol)
    # No regime row for A alone: its features are read. Beside B they are only with the fallback for each symbol.
    assert S.trend_stage(spark, layout, ["A"], cfg).counts["trend_eligible_rows"] == 1
    S.trend_stage(spark, other := S.Layout(layout.base), ["A", "B"], cfg)
    flags = {r.symbol: r for r in spark.read.parquet(other.trend).collect()}
    assert flags["B"].trend_eligible and flags["A"].trend_eligible


def test_prices_of_zero_give_null_returns(spark):
    fills = spark.createDataFrame([("A", D(1), D(2), 0.0), ("B", D(1), D(2), 4.0)], "symbol string, signal_date date, fill_date date, fill_price double")
    exits = spark.createDataFrame([("A", D(1), D(3), "ema", D(4), 5.0, 2), ("B", D(1), D(3), "ema", D(4), 5.0, 2)],
                                  "symbol string, signal_date date, exit_signal_date date, exit_reason string, exit_date date, exit_price double, sessions_held int")
    costs = TR.apply_costs(exits, fills)
    trades = TR.trade_log(fills.select("symbol", F.col("signal_date").alias("date")), fills, exits, costs)
    assert {r.symbol: r.net_return and round(r.net_return, 2) for r in trades.collect()} == {"A": None, "B": 0.25}
    marks = spark.createDataFrame([("A", D(2), 0.0), ("A", D(3), 5.0), ("B", D(2), 4.0), ("B", D(3), 5.0)], "symbol string, date date, adj_close double")
    sessions = PF.numbered_sessions(spark.createDataFrame([(D(i),) for i in (1, 2, 3, 4)], "date date"))
    held = PF.holdings(trades, sessions)
    curve = PF.equity_curve(PF.position_returns(held, trades, marks, sessions), held, sessions.select("date")).orderBy("date").collect()
    assert [round(r.equity, 4) for r in curve] == [1.0, 1.0, 1.025, 1.025]
    assert PF.trade_metrics(trades, sessions).first().closed_trades == 2
