"""Indicators against plain loops."""

from __future__ import annotations

import datetime as dt
import math
import random
import statistics

import pytest
from pyspark.sql import functions as F

from marketbars.config import IndicatorConfig
from marketbars.operators.indicators import compute_features, feature_layer
from marketbars.plans.panel_jobs import BAR_COLUMNS, load_current_panel

PANEL_DDL = (
    "symbol string, date date, open double, high double, low double, close double, adj_close double, "
    "volume bigint, is_missing_bar boolean, pulled_at_utc timestamp"
)

DAY = dt.date(2025, 8, 1)


def random_bars(seed, n):
    """Bars whose ranges, volumes and adjustments vary freely; every ninth session is a gap."""
    rng, rows = random.Random(seed), []
    for i in range(n):
        if i % 9 == 7:
            rows.append(("TEST", DAY + dt.timedelta(days=i), *[None] * 6, True, None))
            continue
        low, high = sorted(rng.uniform(30, 60) for _ in range(2))
        close = rng.uniform(low, high)
        rows.append(("TEST", DAY + dt.timedelta(days=i), rng.uniform(low, high), high, low, close, close * rng.choice([1, 0.5]), rng.randint(1, 900), False, None))
    return rows


def close_to(a, b, tol=1e-6):
    if a is None or b is None:
        return a is None and b is None
    return math.isclose(a, b, rel_tol=0, abs_tol=tol)


def test_indicators_equal_plain_loops(spark):
    rows = random_bars(3, 40)
    cfg = IndicatorConfig(sma_long=5, sma_short=3, ema=4, rsi=3, atr=6, rolling_high=2, volume_sma=4)
    got = compute_features(spark.createDataFrame(rows, PANEL_DDL), cfg, need={"indicator_ready", "tr"}).orderBy("date").collect()

    closes, volumes = [r[6] for r in rows], [r[7] for r in rows]
    ratio = [None if r[8] else r[6] / r[5] for r in rows]
    highs, lows = ([None if q is None else r[at] * q for r, q in zip(rows, ratio)] for at in (3, 4))

    def over(values, n, combine):
        """``combine`` of the last ``n`` rows where all of them have a value."""
        windows = [values[max(0, i + 1 - n) : i + 1] for i in range(len(values))]
        return [combine(w) if len(w) == n and None not in w else None for w in windows]

    before = [None, *closes[:-1]]
    moves = [None if None in (c, p) else c - p for c, p in zip(closes, before)]
    gains = smooth_loop([m if m is None else max(m, 0) for m in moves], 1 / 3, 3)
    losses = smooth_loop([m if m is None else max(-m, 0) for m in moves], 1 / 3, 3)
    ranges = [None if h is None else h - lo if p is None else max(h - lo, abs(h - p), abs(lo - p)) for h, lo, p in zip(highs, lows, before)]
    want = {
        "sma200": over(closes, 5, statistics.fmean),
        "sma50": over(closes, 3, statistics.fmean),
        "ema20": smooth_loop(closes, 2 / 5, 4),
        "rsi14": [None if g is None else 100 * g / (g + x) for g, x in zip(gains, losses)],
        "atr14": smooth_loop(ranges, 1 / 6, 6),
        "rolling_high_20": over(highs, 2, max),
        "volume_sma50": over(volumes, 4, statistics.fmean),
    }
    for i, row in enumerate(got):
        assert close_to(row["tr"], ranges[i])
        values = {name: None if row["is_missing_bar"] else column[i] for name, column in want.items()}
        for name, value in values.items():
            assert close_to(row[name], value), (i, name, row[name], value)
        assert row["indicator_ready"] is (None not in values.values())
    assert any(r["indicator_ready"] for r in got)


def test_prices_that_never_fall_have_an_rsi_of_100(spark):
    rows = [("TEST", DAY + dt.timedelta(days=i), 7.0, 8.0, 6.0, 7.5, 7.5, 3, False, None) for i in range(5)]
    out = compute_features(spark.createDataFrame(rows, PANEL_DDL), IndicatorConfig(rsi=2), need={"rsi14"}).orderBy("date").collect()
    assert [r["rsi14"] for r in out] == [None, None, 100.0, 100.0, 100.0]


def test_zero_close_uses_factor_one(spark):
    rows = [("Z", dt.date(2026, 1, 5), 1.0, 3.0, 0.5, 0.0, 2.0, 10, False, None)]
    out = compute_features(spark.createDataFrame(rows, PANEL_DDL), need={"adj_high"}).first()
    assert out["adj_high"] == 3.0 and out["adj_low"] == 0.5


def test_volume_sma_disabled_gives_null_column(spark):
    cfg = IndicatorConfig(volume_sma=2, include_volume_sma50=False)
    out = compute_features(spark.createDataFrame(random_bars(1, 3), PANEL_DDL), cfg, need={"volume_sma50"})
    assert out.where(F.col("volume_sma50").isNotNull()).count() == 0
    assert "volume_sma50" in out.columns


def smooth_loop(values, alpha, warmup):
    """Plain-Python smoother: first-value seed, gap decay (1-a)^(g+1), warm-up count."""
    out, m, weight, seen = [], None, 1.0, 0
    for x in values:
        if m is None:
            if x is not None:
                m, weight, seen = x, 1.0, 1
        else:
            weight *= 1 - alpha
            if x is not None:
                m = (weight * m + alpha * x) / (weight + alpha)
                weight = 1.0
                seen += 1
        out.append(m if seen >= warmup else None)
    return out


@pytest.mark.parametrize("symbol_count", [3])
def test_ema_matches_loop_on_landed_panel(spark, tables_dir, symbol_count):
    current = load_current_panel(spark, tables_dir)
    features = feature_layer(current)
    rows = features.select("symbol", "date", "adj_close", "is_missing_bar", "ema20").orderBy("symbol", "date").collect()
    by_symbol = {}
    for r in rows:
        by_symbol.setdefault(r["symbol"], []).append(r)
    assert len(by_symbol) >= symbol_count
    for sym, rs in by_symbol.items():
        expected = smooth_loop([r["adj_close"] for r in rs], 2 / 21, 20)
        for r, e in zip(rs, expected):
            want = None if r["is_missing_bar"] else e
            assert close_to(r["ema20"], want, 1e-9), (sym, r["date"], r["ema20"], want)


def test_rsi_stays_within_bounds(spark, tables_dir):
    features = feature_layer(load_current_panel(spark, tables_dir, columns=BAR_COLUMNS))
    bad = features.where((F.col("rsi14") < 0) | (F.col("rsi14") > 100)).count()
    assert bad == 0


def test_smoothing_passes_other_columns_through_unchanged(spark):
    from marketbars.functions.smoothing import exponential, smooth_per_series

    rows = [("0700", dt.date(2026, 1, 5), 2**53 + 1, dt.datetime(2500, 1, 1), 1.0), ("0700", dt.date(2026, 1, 6), None, None, 2.0)]
    df = spark.createDataFrame(rows, "symbol string, date date, volume long, pulled_at_utc timestamp, close double")
    out = smooth_per_series(df, [exponential("close", "ema", 1)])
    assert out.drop("ema").exceptAll(df).count() == 0 and df.exceptAll(out.drop("ema")).count() == 0


def test_window_means_of_whole_series_equal_windows_to_the_last_bit(spark):
    from marketbars.functions.smoothing import WindowMean, smooth_per_series
    from marketbars.functions.windows import full_window_mean

    rng = random.Random(4)
    rows = [("A", i, None if i in (90, 91, 150) else rng.uniform(1, 900), rng.randrange(1 << 56)) for i in range(300)]
    rows += [("B", i, rng.uniform(1, 9), None) for i in range(19)] + [("C", i, float("nan") if i == 3 else 0.1 * i, i) for i in range(40)]
    df = spark.createDataFrame(rows, "symbol string, date int, close double, volume long").repartition(5)
    sources = {"close20": ("close", 20), "volume7": ("volume", 7)}
    windows = df.withColumns({name: full_window_mean(*of) for name, of in sources.items()})
    means = smooth_per_series(df, [], [WindowMean(source, name, size) for name, (source, size) in sources.items()])
    assert sorted(map(str, means.collect())) == sorted(map(str, windows.collect()))


def test_indicators_with_a_smoothed_one_have_no_window_for_each_average(spark):
    ddl = "symbol string, date date, adj_close double, is_missing_bar boolean"
    plan = compute_features(spark.createDataFrame([], ddl), need={"sma200", "ema20"})._jdf.queryExecution().toString()
    assert "specifiedwindowframe(RowFrame, -199" not in plan
