"""Layers after nightly updates, stops and withdrawals equal those of one load."""

from __future__ import annotations

import datetime as dt
import os
import re
import tempfile

import pytest
from pyspark.sql import functions as F

from marketbars.config import ChainConfig, IndicatorConfig, StrategyConfig
from marketbars.plans import updates as U
from marketbars.plans.stages import Layout
from marketbars.sources.layers import SYMBOL_GROUPS, symbol_group

from tests.feeds import bars_frame, requests_frame

# Short periods, so that a few sessions already give signals.
CFG = ChainConfig(indicators=IndicatorConfig(3, 2, 2, 2, 2, 2, 2), strategy=StrategyConfig(rsi_below=60, rsi_reclaim=40, roc_period=2))
LAYERS = ["keyed", "cleaned", "features", "signals"]
DAYS = [f"202506{d:02d}" for d in range(2, 14)]


def bars_of(run, symbol, closes, first=0, **changes):
    """(row_id, request_id, symbol, feed, day, close, open, high, low, volume, pulled, file, row_no) for consecutive days."""
    request = 10 * run + ["SPY", "UP", "DOWN", "LATE"].index(symbol)
    pulled = dt.datetime(2026, 3, run, 12)
    return [
        (1000 * request + i, request, symbol, "TRADES", DAYS[first + i], c, None, None, changes.get("low"), None, pulled, f"run{run}", i)
        for i, c in enumerate(closes)
    ]


@pytest.fixture(scope="module")
def landed(spark):
    """Run 2 corrects and invalidates bars of run 1; run 3 adds a session, and a symbol that only it asked for."""
    bars = bars_of(1, "SPY", [50, 51, 53, 52, 55, 56, 58]) + bars_of(1, "UP", [20, 22, 21, 19, 22, 24, 25]) + bars_of(1, "DOWN", [9, 8, 7], 8)
    bars += bars_of(2, "UP", [24, 26], 4) + bars_of(2, "DOWN", [8], 8, low=99.0)
    bars += bars_of(3, "SPY", [58, 60], 6) + bars_of(3, "LATE", [5, 6, 7, 8], 4)
    requests = {(b[1], b[1] // 10, b[2], "TRADES", "ok") for b in bars}
    return bars_frame(spark, bars).checkpoint(), requests_frame(spark, sorted(requests)).checkpoint()


def layout() -> Layout:
    return Layout(tempfile.mkdtemp(prefix="marketbars-test-"))


def load(spark, landed, to: Layout, *runs: int):
    bars, requests = landed
    some = requests.where(F.col("run_id").isin(*runs))
    return U.take_in(spark, bars.join(some, "request_id", "left_semi"), some, to, CFG)


def contents(spark, of: Layout) -> dict[str, list[str]]:
    return {name: sorted(str(r.asDict()) for r in U.read_updated(spark, of, name).collect()) for name in LAYERS}


def files(of: Layout) -> set[str]:
    return {os.path.join(d, f) for d, _, fs in os.walk(of.base) for f in fs if f.endswith(".parquet")}


@pytest.fixture(scope="module")
def one_load(spark, landed):
    at_once = {}
    for runs in ((1, 2), (1, 2, 3)):
        load(spark, landed, to := layout(), *runs)
        at_once[runs] = contents(spark, to)
    assert any("'is_entry': True" in r for r in at_once[1, 2, 3]["signals"])
    return at_once


def test_a_correction_leaves_other_symbols_alone(spark, landed):
    bars, requests = landed
    kept = bars.where("request_id != 22"), requests.where("request_id != 22")  # without the bar that run 2 makes invalid
    load(spark, kept, to := layout(), 1)
    before = files(to)
    load(spark, kept, to, 1, 2)
    changed = before - files(to)
    groups = {r.symbol: r.part for r in requests.select("symbol", symbol_group().alias("part")).distinct().collect()}
    assert len(set(groups.values())) == len(groups)
    assert changed and all(f"symbol_group={groups['UP']}" in f for f in changed)


def test_a_withdrawal_leaves_other_symbols_alone(spark, landed):
    bars, requests = landed
    kept = bars.where("request_id != 22"), requests.where("request_id != 22")
    load(spark, kept, to := layout(), 1, 2)
    before = files(to)
    U.mark_run(spark, to, 2, withdrawn=True)
    assert U.update_layers(spark, kept[1], to, CFG)
    group = requests.where("symbol = 'UP'").select(symbol_group()).first()[0]
    changed = before - files(to)
    assert changed and all(f"symbol_group={group}" in f for f in changed)


def partition_filters(df) -> list[str]:
    """Of each scan of a stored layer, the filters that choose its partitions."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return re.findall(r"PartitionFilters: (\[.*?\]), PushedFilters", plan)


def test_groups_choose_partitions_without_a_shuffle(spark, landed):
    load(spark, landed, to := layout(), 1)
    up = spark.createDataFrame([("UP",)], "symbol string")
    rows = U._within(U.read_updated(spark, to, "features"), U._groups(up))
    assert {r.symbol for r in rows.collect()} == {"UP"}
    assert all("symbol_group" in f for f in partition_filters(rows)) and partition_filters(rows)
    assert "Exchange" not in rows._jdf.queryExecution().executedPlan().toString()


def test_groups_of_repeated_missing_and_no_symbols(spark):
    symbols = spark.createDataFrame([("A",), ("A",), (None,), ("",)], "symbol string")
    groups = U._groups(symbols, symbols)
    assert len(groups) == len(set(groups)) == symbols.select(symbol_group()).distinct().count()
    assert sorted(U._within(symbols, U._groups(symbols)).collect(), key=str) == sorted(symbols.collect(), key=str)
    nothing = symbols.limit(0)
    assert U._within(symbols, U._groups(nothing)).isEmpty()


def test_layers_of_many_symbols_have_few_files(spark):
    symbols = spark.range(600).select(F.format_string("S%03d", "id").alias("symbol"), F.lit(dt.date(2025, 6, 2)).alias("date"))
    groups = U._groups(symbols)
    U._Update(spark, to := layout(), 1).replace("cleaned", symbols, groups, {})
    assert U.read_updated(spark, to, "cleaned").count() == 600
    assert len([f for f in files(to) if "cleaned" in f]) <= SYMBOL_GROUPS


def test_kinds_of_changes(spark):
    day = dt.date(2025, 6, 2)
    row = lambda symbol, close: (symbol, day, close is None, *[close] * 5, None)
    ddl = "symbol string, date date, is_missing_bar boolean, open double, high double, low double, close double, adj_close double, volume long"
    old = spark.createDataFrame([row("A", 1.0), row("B", 1.0), row("C", None), row("D", 1.0), row("E", None)], ddl)
    new = spark.createDataFrame([row("A", 2.0), row("B", None), row("C", 3.0), row("E", None), row("F", None)], ddl)
    got = {(r.symbol, r.change, r.old_adj_close, r.new_adj_close) for r in U.panel_changes(old, new).collect()}
    assert got == {("A", "reverted", 1.0, 2.0), ("B", "emptied", 1.0, None), ("C", "filled", None, 3.0), ("D", "dropped", 1.0, None), ("F", "new", None, None)}
