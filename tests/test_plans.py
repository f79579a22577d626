"""Plan shape: pushed filters, pruned scans, no row-at-a-time Python, broadcast dimensions."""

from __future__ import annotations
from marketbars.plans import panel_jobs as PJ


def physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def broadcast_parts(df) -> list[str]:
    """What each broadcast of the plan sends: the lines indented below it."""
    lines = physical_plan(df).splitlines()
    depth = [len(line) - len(line.lstrip(" :+-")) for line in lines]
    parts = []
    for i, line in enumerate(lines):
        if line.lstrip(" :+-").startswith("BroadcastExchange"):
            end = next((j for j in range(i + 1, len(lines)) if depth[j] <= depth[i]), len(lines))
            parts.append("\n".join(lines[i + 1 : end]))
    return parts


def test_benchmark_filter_reaches_the_scan(spark, tables_dir):
    plan = physical_plan(PJ.regime_table(spark, tables_dir))
    assert "EqualTo(symbol,SPY)" in plan


def test_scan_reads_only_needed_columns(spark, tables_dir):
    plan = physical_plan(PJ.sma_long(spark, tables_dir))
    schema = [line for line in plan.splitlines() if "ReadSchema" in line]
    assert schema and all("volume" not in s and "high" not in s for s in schema)


def test_no_row_at_a_time_python(spark, tables_dir):
    for job in (PJ.load_features, PJ.entry_signal, PJ.regime_uptrend_symbols):
        plan = physical_plan(job(spark, tables_dir))
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_flagship_stays_native(spark, tables_dir):
    plan = physical_plan(PJ.regime_uptrend_symbols(spark, tables_dir))
    assert "FlatMapGroupsIn" not in plan


def test_regime_join_is_broadcast_after_execution(spark, tables_dir):
    # The regime dimension is not hinted: adaptive execution broadcasts it once its
    # measured size is known, and would keep a sort-merge join beyond the threshold.
    df = PJ.load_signals(spark, tables_dir)
    df.collect()
    final = physical_plan(df)
    assert "isFinalPlan=true" in final and "BroadcastHashJoin" in final


def test_missing_bar_runs_keep_the_grid_off_the_driver(spark, tmp_path):
    from marketbars.plans.feed_jobs import missing_bar_runs
    from tests.feeds import bars_frame, requests_frame

    requests_frame(spark, [(i, 1, f"S{i}", "TRADES", "ok") for i in range(30)]).write.parquet(f"{tmp_path}/feed_requests.parquet")
    # All symbols but one lack the second of three sessions.
    rows = [(i * 10 + d, i, f"S{i}", "TRADES", f"2026010{d}", 50.0) for i in range(30) for d in (5, 6, 7) if d != 6 or i == 0]
    bars_frame(spark, rows).write.parquet(f"{tmp_path}/feed_bars.parquet")
    runs = missing_bar_runs(spark, str(tmp_path))
    assert sorted((r.symbol, r.sessions, r.position) for r in runs.collect()) == sorted((f"S{i}", 1, "inner") for i in range(1, 30))
    assert broadcast_parts(runs) and not any("Generate" in part for part in broadcast_parts(runs))
