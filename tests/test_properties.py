"""Property checks on generated inputs: the recursive smoother against a plain
Python loop, and the current-version pick against a brute-force maximum."""

from __future__ import annotations

import datetime as dt

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from marketbars.functions.smoothing import exponential, smooth_per_series, wilder
from marketbars.operators.panel import current_panel

D0 = dt.date(2026, 1, 1)
SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])

values = st.lists(st.one_of(st.none(), st.floats(min_value=0.5, max_value=500.0)), min_size=1, max_size=40)


def loop_smoother(xs, alpha, warmup):
    """Adjust-free exponential average: seeded by the first value, a gap of g rows
    weighs the old state by (1-a)^(g+1), nulls repeat the state, and nothing is
    shown before ``warmup`` values were seen."""
    out, m, seen, gap = [], None, 0, 0
    for x in xs:
        if x is None:
            if m is not None:
                gap += 1
        else:
            if m is None:
                m = x
            else:
                k = (1.0 - alpha) ** (gap + 1)
                m = (k * m + alpha * x) / (k + alpha)
            gap = 0
            seen += 1
        out.append(m if seen >= warmup else None)
    return out


@SETTINGS
@given(a=values, b=values, period=st.integers(min_value=1, max_value=6))
def test_smoother_matches_loop(spark, a, b, period):
    rows = [("A", D0 + dt.timedelta(days=i), x) for i, x in enumerate(a)]
    rows += [("B", D0 + dt.timedelta(days=i), x) for i, x in enumerate(b)]
    df = spark.createDataFrame(rows, "symbol string, date date, v double")
    specs = [exponential("v", "ema", period), wilder("v", "wilder", period)]
    got = {(r.symbol, r.date): r for r in smooth_per_series(df, specs).collect()}
    for symbol, xs in (("A", a), ("B", b)):
        for spec, col in ((specs[0], "ema"), (specs[1], "wilder")):
            want = loop_smoother(xs, spec.alpha, spec.warmup)
            for i, w in enumerate(want):
                g = got[(symbol, D0 + dt.timedelta(days=i))][col]
                assert (g is None) == (w is None), (symbol, col, i, g, w)
                if w is not None:
                    assert g == pytest.approx(w, rel=1e-12)


version = st.tuples(
    st.sampled_from(["AAA", "BBB"]),
    st.integers(min_value=0, max_value=2),
    st.one_of(st.none(), st.integers(min_value=0, max_value=3)),
    st.sampled_from(["run=1", "run=2"]),
    st.integers(min_value=0, max_value=2),
)


@SETTINGS
@given(rows=st.lists(version, min_size=1, max_size=25))
def test_current_version_is_the_brute_force_maximum(spark, rows):
    t0 = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
    data = [
        (i, s, D0 + dt.timedelta(days=d), None if p is None else t0 + dt.timedelta(hours=p), f, n, float(i))
        for i, (s, d, p, f, n) in enumerate(rows)
    ]
    df = spark.createDataFrame(
        data, "panel_row_id bigint, symbol string, date date, pulled_at_utc timestamp, file_name string, row_no int, close double"
    )
    got = {(r.symbol, r.date): r.panel_row_id for r in current_panel(df).collect()}
    best = {}
    for rid, s, d, p, f, n, _ in data:
        # Latest pull wins and a null pull loses; ties go to the last read (file, row, id).
        rank = (p is not None, p or t0, f, n, rid)
        if (s, d) not in best or rank > best[(s, d)][0]:
            best[(s, d)] = (rank, rid)
    assert got == {k: v[1] for k, v in best.items()}


def loop_first_exit(rows, stop, time_limit):
    """The first exit of a signal on row 0: fill at the next real row's open, then
    walk real rows (the fill row is session 1) until stop, ema or time fires, and
    fill the exit at the following real row's open. None when nothing fills."""
    real = [r for r in rows if r[1] is not None]
    if len(real) < 2:
        return None, None
    entry = real[1][1]
    for s in range(1, time_limit + 1):
        i = s
        if i >= len(real):
            return entry, None
        day, c, ema = real[i]
        reason = "stop" if c <= entry * (1 - stop) else "ema" if c < ema else "time" if s == time_limit else None
        if reason:
            if i + 1 >= len(real):
                return entry, None
            return entry, (day, reason, real[i + 1][0], real[i + 1][1], s)
    return entry, None


closes = st.lists(st.one_of(st.none(), st.floats(min_value=50.0, max_value=150.0)), min_size=1, max_size=25)


@SETTINGS
@given(
    first=st.floats(min_value=50.0, max_value=150.0),
    rest=closes,
    ema=st.floats(min_value=40.0, max_value=160.0),
    time_limit=st.integers(min_value=1, max_value=5),
)
def test_first_exit_matches_loop(spark, first, rest, ema, time_limit):
    from marketbars.config import StrategyConfig
    from marketbars.operators import trades as TR

    values = [first] + rest
    rows = [(D0 + dt.timedelta(days=i), v, ema) for i, v in enumerate(values)]
    frame = spark.createDataFrame(
        [("AAA", d, v, v, v, None if v is None else e, v is None) for d, v, e in rows],
        "symbol string, date date, open double, close double, adj_close double, ema20 double, is_missing_bar boolean",
    )
    cfg = StrategyConfig(stop_loss=0.05, time_limit=time_limit)
    sessions = TR.real_sessions(frame)
    fills = TR.next_open_fill(spark.createDataFrame([("AAA", D0)], "symbol string, date date"), sessions)
    got = TR.first_exit(fills, sessions, cfg).collect()
    entry, want = loop_first_exit(rows, 0.05, time_limit)
    if entry is None:
        assert got == []
        return
    assert len(got) == 1
    g = got[0]
    have = None if g["exit_reason"] is None else (
        g["exit_signal_date"], g["exit_reason"], g["exit_date"], g["exit_price"], g["sessions_held"]
    )
    assert have == want
