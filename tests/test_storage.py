"""Partitioned layers: appends, whole-partition replacement, refresh and stages."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
import uuid

import pytest
from pyspark.sql import functions as F

from marketbars.config import check_write_mode
from marketbars.operators import ingest as I
from marketbars.plans import stages as S
from marketbars.plans.panel_jobs import load_features
from marketbars.sources.layers import append_layer, read_layer, read_stored, replace_partitions, with_date_parts

from tests.feeds import bars_frame, requests_frame

ROWS_DDL = "symbol string, date date, v double"


def scratch() -> str:
    return tempfile.mkdtemp(prefix="marketbars-test-")


def files_under(path):
    return sorted(os.path.join(d, f) for d, _, fs in os.walk(path) for f in fs if f.endswith(".parquet"))


def test_append_keeps_partition_values_as_text(spark):
    path = scratch() + "/layer"
    df = spark.createDataFrame([("0700", dt.date(2026, 2, 27), 1.0), ("0700", dt.date(2026, 3, 2), 2.0)], ROWS_DDL)
    append_layer(with_date_parts(df), path, ["symbol", "year", "month"])
    assert sorted(os.listdir(path + "/symbol=0700/year=2026")) == ["month=02", "month=03"]
    back = read_layer(spark, path, df.schema, ["symbol", "year", "month"])
    assert {(r["symbol"], r["month"]) for r in back.collect()} == {("0700", "02"), ("0700", "03")}
    append_layer(with_date_parts(df), path, ["symbol", "year", "month"])
    assert read_layer(spark, path, df.schema, ["symbol", "year", "month"]).count() == 4


def test_ingestion_sends_trade_rows_to_their_partitions_once(spark, monkeypatch):
    requests = requests_frame(spark, [(1, 10, "SPY", "TRADES", "ok"), (2, 10, "SPY", "ADJUSTED_LAST", "ok"), (3, None, "QQQ", "TRADES", "ok")])
    bars = bars_frame(spark, [
        (1, 1, "SPY", "TRADES", "20250602", 40.0), (1, 1, "SPY", "TRADES", "20250602", 40.0), (2, 2, "SPY", "ADJUSTED_LAST", "20250602", 10.0),
        (3, 3, " qqq", "TRADES", "20250602", 7.0), (4, 99, "IWM", "TRADES", "20250603", 8.0), (5, None, "IWM", "TRADES", "20250604", 8.0),
        (6, 1, None, "TRADES", "20250602", 9.0), (7, 1, "SPY", None, "20250602", 9.0), (8, 1, "SPY", "TRADES", "20250603", None),
    ])
    hint, hints = type(bars).hint, []
    monkeypatch.setattr(type(bars), "hint", lambda self, name, *columns: hints.append(name) or hint(self, name, *columns))
    S.ingest_stage(spark, bars, requests, layout := S.Layout(scratch()))
    assert hints == ["rebalance"]
    want = I.kept_rows(I.typed_feed_rows(bars, requests), "TRADES").drop("drop_reason", "landed_pulled_at_utc")
    raw = read_stored(spark, layout.raw, ["symbol"])
    assert set(raw.columns) == {*want.columns, "year", "month"}
    same = lambda df: sorted(map(str, df.select(want.columns).collect()))
    assert same(raw) == same(want) and len(same(want)) == 5
    assert sorted(r.row_id for r in read_stored(spark, layout.normalized, ["symbol"]).collect()) == [1, 1, 3, 4, 5]


def test_replace_touches_only_written_partitions(spark):
    path = scratch() + "/layer"
    first = spark.createDataFrame([("A", dt.date(2026, 1, 1), 1.0), ("B", dt.date(2026, 1, 1), 1.0)], ROWS_DDL)
    replace_partitions(first, path, ["symbol"])
    b_files = files_under(path + "/symbol=B")
    second = spark.createDataFrame([("A", dt.date(2026, 1, 2), 2.0), ("A", dt.date(2026, 1, 3), 3.0)], ROWS_DDL)
    replace_partitions(second, path, ["symbol"])
    replace_partitions(second, path, ["symbol"])
    assert files_under(path + "/symbol=B") == b_files
    got = sorted((r["symbol"], r["v"]) for r in spark.read.parquet(path).collect())
    assert got == [("A", 2.0), ("A", 3.0), ("B", 1.0)]


def test_replace_of_the_layer_being_read(spark):
    path = scratch() + "/layer"
    replace_partitions(spark.createDataFrame([("A", dt.date(2026, 1, 1), 1.0)], ROWS_DDL), path, ["symbol"])
    again = spark.read.parquet(path).withColumn("v", F.col("v") + 1)
    replace_partitions(again, path, ["symbol"], rewrites_input=True)
    assert [r["v"] for r in spark.read.parquet(path).collect()] == [2.0]


def test_unknown_write_mode_is_rejected():
    with pytest.raises(ValueError):
        check_write_mode("merge")


def test_features_as_of_equal_full_history_values(spark, tables_dir):
    from marketbars.plans.panel_jobs import features_as_of

    cut = features_as_of(spark, tables_dir)
    full = load_features(spark, tables_dir).where(F.col("date") <= F.lit(dt.date(2024, 6, 28))).select(*cut.columns)
    assert cut.exceptAll(full).count() == 0 and full.exceptAll(cut).count() == 0


def test_results_do_not_depend_on_shuffle_partitions(spark, tables_dir):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        a = load_features(spark, tables_dir).collect()
        spark.conf.set("spark.sql.shuffle.partitions", "13")
        b = load_features(spark, tables_dir).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert sorted(map(tuple, a)) == sorted(map(tuple, b))


def test_stages_write_layers_and_reports(spark, small_tables_dir):
    from marketbars.sources.tables import read_table

    layout = S.Layout(scratch())
    bars = read_table(spark, small_tables_dir, "feed_bars")
    requests = read_table(spark, small_tables_dir, "feed_requests")
    ingest = S.ingest_stage(spark, bars, requests, layout)
    assert ingest.counts["requested"] > 0 and os.path.isdir(layout.normalized)
    pairs = requests.select("run_id", F.upper(F.trim("symbol")).alias("symbol")).distinct().count()
    assert ingest.counts["requested"] == pairs
    assert ingest.counts["succeeded"] + ingest.counts["failed"] == pairs
    symbols = [r["symbol"] for r in requests.select("symbol").distinct().collect()]
    clean = S.normalize_stage(spark, layout, symbols)
    c = clean.counts
    assert c["source_rows"] - c["duplicate_rows_removed"] - c["invalid_rows_removed"] == c["aligned_rows"] - c["missing_bar_rows"]
    S.indicators_stage(spark, layout, symbols)
    regime = S.regime_stage(spark, layout, symbols)
    assert regime.counts["total_rows"] > 0
    written = spark.read.parquet(layout.regime)
    assert regime.counts["total_rows"] == written.count()
    assert regime.counts["regime_on_rows"] == written.where("regime_on").count()
    # A symbol without features writes nothing, touches no partition and reports zero rows.
    assert S.regime_stage(spark, layout, ["ZZZZ"]).counts["total_rows"] == 0
    assert spark.read.parquet(layout.regime).count() == written.count()
    trend = S.trend_stage(spark, layout, symbols)
    assert trend.counts["trend_known_rows"] <= trend.counts["total_rows"]
    written = spark.read.parquet(layout.trend)
    assert trend.counts["total_rows"] == written.count()
    assert trend.counts["trend_eligible_rows"] == written.where("trend_eligible").count()
    assert os.path.isdir(os.path.join(layout.reports, trend.run_id, "trend_report"))
    with pytest.raises(ValueError):
        S.regime_stage(spark, layout, symbols, cfg=S.RegimeConfig(benchmark_symbol="NOPE"))


def test_empty_cleaning_input_warns(spark):
    result = S.normalize_stage(spark, S.Layout(scratch()), ["AAA"])
    assert result.warnings == ["empty input"]
    report = spark.read.json(result.report).first()
    assert (report.symbols_requested, report.source_rows, report.aligned_rows, report.warning) == (1, 0, 0, "empty input")


def test_reading_a_layer_lists_its_folders_in_few_tasks(spark):
    path = scratch()
    rows = spark.range(100).select(F.format_string("%04d", "id").alias("symbol"), F.lit(dt.date(2026, 1, 5)).alias("date"))
    append_layer(rows, path, ["symbol"])
    key = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    before = spark.conf.get(key)
    for read in (lambda: read_stored(spark, path, ["symbol"]), lambda: read_layer(spark, path, rows.schema, ["symbol"])):
        spark.sparkContext.setJobGroup(group := uuid.uuid4().hex, "open a layer")
        layer = read()
        tracker = spark.sparkContext.statusTracker()
        stages = [tracker.getStageInfo(s) for job in tracker.getJobIdsForGroup(group) for s in tracker.getJobInfo(job).stageIds]
        assert sum(s.numTasks for s in stages) < 50
        assert {r.symbol for r in layer.collect()} == {f"{i:04d}" for i in range(100)}
    assert spark.conf.get(key) == before


def test_layer_files_are_in_symbol_date_order(spark):
    path = scratch()
    rows = [("B", dt.date(2026, 1, d), float(d)) for d in (5, 2, 9, 1)] + [("A", dt.date(2026, 1, d), 1.0) for d in (3, 1)]
    df = spark.createDataFrame(rows, ROWS_DDL).repartition(3)
    append_layer(df, path, [])
    for f in files_under(path):
        keys = [(r.symbol, r.date) for r in spark.read.parquet(f).collect()]
        assert keys == sorted(keys)
