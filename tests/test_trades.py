"""Exits, costs, trade statuses and portfolio weights on small made-up series."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from marketbars.config import StrategyConfig
from marketbars.operators import portfolio as PF
from marketbars.operators import trades as TR
from marketbars.plans import strategy_jobs as SJ

FEATURES_DDL = "symbol string, date date, open double, close double, adj_close double, ema20 double, is_missing_bar boolean"
D0 = dt.date(2026, 1, 5)


def features(spark, symbol, closes, ema=0.0, gaps=()):
    rows = []
    for i, c in enumerate(closes):
        day = D0 + dt.timedelta(days=i)
        if i in gaps:
            rows.append((symbol, day, None, None, None, None, True))
        else:
            rows.append((symbol, day, float(c), float(c), float(c), float(ema), False))
    return spark.createDataFrame(rows, FEATURES_DDL)


def run_exit(spark, closes, cfg, ema=0.0, gaps=()):
    f = features(spark, "AAA", closes, ema, gaps)
    sessions = TR.real_sessions(f)
    fills = TR.next_open_fill(spark.createDataFrame([("AAA", D0)], "symbol string, date date"), sessions)
    return fills, TR.first_exit(fills, sessions, cfg).first()


def test_stop_fires_first_and_beats_ema_on_the_same_day(spark):
    cfg = StrategyConfig(stop_loss=0.05)
    # Fill at 100 on day 2; day 3 closes at 94: stop (and below the EMA of 99).
    _, ex = run_exit(spark, [100, 100, 94, 95], cfg, ema=99.0)
    assert (ex["exit_reason"], ex["sessions_held"], ex["exit_date"], ex["exit_price"]) == ("stop", 2, D0 + dt.timedelta(days=3), 95.0)


def test_target_when_enabled(spark):
    cfg = StrategyConfig(use_take_profit=True, take_profit=0.03)
    _, ex = run_exit(spark, [100, 100, 101, 104, 104], cfg)
    assert ex["exit_reason"] == "target" and ex["sessions_held"] == 3


def test_ema_break(spark):
    _, ex = run_exit(spark, [100, 100, 100, 100, 100], StrategyConfig(), ema=100.5)
    assert ex["exit_reason"] == "ema" and ex["sessions_held"] == 1


def test_time_limit_skips_gap_rows(spark):
    cfg = StrategyConfig(time_limit=3)
    _, ex = run_exit(spark, [100, 100, 100, None, 100, 100, 100], cfg, gaps=(3,))
    assert ex["exit_reason"] == "time" and ex["exit_signal_date"] == D0 + dt.timedelta(days=4)
    assert ex["exit_date"] == D0 + dt.timedelta(days=5)


def test_no_rule_yet_leaves_the_trade_open(spark):
    fills, ex = run_exit(spark, [100, 100, 100], StrategyConfig())
    assert ex["exit_reason"] is None and ex["exit_price"] is None
    log = TR.trade_log(
        spark.createDataFrame([("AAA", D0)], "symbol string, date date"),
        fills,
        TR.first_exit(fills, TR.real_sessions(features(spark, "AAA", [100, 100, 100]))),
        TR.apply_costs(TR.first_exit(fills, TR.real_sessions(features(spark, "AAA", [100, 100, 100]))), fills),
    ).first()
    assert log["status"] == "open"


def test_rule_on_the_last_row_leaves_every_exit_column_null(spark):
    # Fill at 100 on day 2; day 3 (the last row) closes at 90: a stop with no later bar.
    _, ex = run_exit(spark, [100, 100, 90], StrategyConfig())
    assert all(ex[c] is None for c in ("exit_signal_date", "exit_reason", "exit_date", "exit_price", "sessions_held"))


def test_no_later_bar_means_no_fill(spark):
    f = features(spark, "AAA", [100])
    fills = TR.next_open_fill(spark.createDataFrame([("AAA", D0)], "symbol string, date date"), TR.real_sessions(f))
    assert fills.first()["fill_price"] is None


def test_costs_on_both_legs(spark):
    exits = spark.createDataFrame([("AAA", D0, 110.0)], "symbol string, signal_date date, exit_price double")
    fills = spark.createDataFrame([("AAA", D0, 100.0)], "symbol string, signal_date date, fill_price double")
    c = TR.apply_costs(exits, fills, StrategyConfig(slippage_bps=10, commission=5, notional=10000)).first()
    assert c["gross_return"] == pytest.approx(0.10)
    assert c["net_return"] == pytest.approx(110 * 0.999 / (100 * 1.001) - 1 - 2 * 5 / 10000)


def test_weights_are_equal_capped_and_sum_to_at_most_one(spark):
    sessions = PF.numbered_sessions(spark.createDataFrame([(D0 + dt.timedelta(days=i),) for i in range(5)], "date date"))
    trades = spark.createDataFrame(
        [(f"S{i}", D0, D0 + dt.timedelta(days=1), None if i % 2 else D0 + dt.timedelta(days=3), "open" if i % 2 else "closed")
         for i in range(12)],
        "symbol string, signal_date date, entry_date date, exit_date date, status string",
    )
    held = PF.holdings(trades, sessions, StrategyConfig(max_positions=10))
    weights = {r["date"]: (r["positions"], r["weight"], r["cash_share"]) for r in PF.equal_weights(held).collect()}
    assert weights[D0 + dt.timedelta(days=1)] == (12, pytest.approx(1 / 12), pytest.approx(0.0))
    assert weights[D0 + dt.timedelta(days=3)] == (6, pytest.approx(0.1), pytest.approx(0.4))
    total = held.groupBy("date").agg(F.sum("weight").alias("w")).agg(F.max("w")).first()[0]
    assert total <= 1.0 + 1e-12
    changes = PF.holding_changes(held, sessions)
    assert changes.where((F.col("change") == "removed") & (F.col("date") == D0 + dt.timedelta(days=3))).count() == 6


def test_trade_log_statuses_on_landed_panel(spark, tables_dir):
    run = SJ.run_strategy(spark, tables_dir)
    log = run.trades.collect()
    assert log, "no selected signals"
    for r in log:
        if r["entry_price"] is None:
            assert r["status"] == "unfilled"
        elif r["exit_price"] is None:
            assert r["status"] == "open"
        else:
            assert r["status"] == "closed" and r["net_return"] is not None
    assert run.candidates.groupBy("date").count().agg(F.max("count")).first()[0] <= run.cfg.max_new_signals


TRADES_DDL = (
    "symbol string, signal_date date, entry_date date, entry_price double, exit_date date, exit_price double, "
    "exit_reason string, sessions_held int, net_return double, status string"
)


def made_up_trades(spark):
    d = D0
    return spark.createDataFrame(
        [
            ("AAA", d, d, 10.0, d, 9.0, "stop", 3, -0.1, "closed"),
            ("BBB", d, d, 10.0, d, 9.5, "stop", 5, -0.05, "closed"),
            ("CCC", d, d, 10.0, d, 11.0, "ema", 4, 0.1, "closed"),
            ("DDD", d, d, 10.0, d, 10.0, "ema", 2, 0.0, "closed"),
            ("EEE", d, d, 10.0, d, 12.0, "time", 20, 0.2, "closed"),
            # An open trade (rule fired, no later bar) and an unfilled signal are left out.
            ("FFF", d, d, 10.0, None, None, "time", 20, None, "open"),
            ("GGG", d, None, None, None, None, None, None, None, "unfilled"),
        ],
        TRADES_DDL,
    )


def test_outcomes_by_reason_counts_closed_trades_only(spark):
    got = {r["exit_reason"]: r.asDict() for r in PF.outcomes_by_reason(made_up_trades(spark)).collect()}
    assert set(got) == {"stop", "ema", "time"}
    assert got["stop"]["trades"] == 2 and got["stop"]["win_rate"] == 0.0
    assert got["stop"]["mean_net_return"] == pytest.approx(-0.075)
    assert got["stop"]["mean_sessions_held"] == pytest.approx(4.0)
    assert got["ema"]["trades"] == 2 and got["ema"]["win_rate"] == 0.5
    assert got["time"]["trades"] == 1 and got["time"]["mean_net_return"] == pytest.approx(0.2)


def test_trade_log_table_keeps_earlier_runs(spark, tmp_path):
    table = str(tmp_path / "trades")
    trades = made_up_trades(spark)
    first = SJ.write_trade_log(trades, table, run_id="r1")
    second = SJ.write_trade_log(trades.where("status = 'closed'"), table, run_id="r2")
    assert first.count() == 7 and second.count() == 5
    assert sorted(first.columns) == sorted(trades.columns)
    stored = spark.read.parquet(table)
    assert {r["run_id"]: r["count"] for r in stored.groupBy("run_id").count().collect()} == {"r1": 7, "r2": 5}
