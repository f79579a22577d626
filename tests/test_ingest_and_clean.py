"""Ingestion typing, adjusted closes and cleaning steps on small landed feeds."""

from __future__ import annotations

import datetime as dt
import random

from marketbars.operators import ingest as I
from marketbars.plans import feed_jobs as FJ

from tests.feeds import bars_frame, requests_frame

REQS = [(1, 10, "SPY", "TRADES", "ok"), (2, 10, "SPY", "ADJUSTED_LAST", "ok")]


def ingest(spark, bars, reqs=REQS):
    return I.ingest_bars(bars_frame(spark, bars), requests_frame(spark, reqs), keep_order=True)


def test_adjusted_close_needs_the_same_run_and_date(spark):
    rows = ingest(spark, [
        (1, 1, " spy ", "TRADES", "20250602", 40.0), (2, 1, "SPY", "TRADES", "2025-06-03", 44.0), (3, 1, "SPY", "TRADES", "20250604", 48.0),
        (4, 2, "SPY", "ADJUSTED_LAST", "20250604", 12.0), (5, 2, "SPY", "ADJUSTED_LAST", "20250602", 10.0),
    ]).orderBy("date").collect()
    assert {r["symbol"] for r in rows} == {"SPY"}
    assert (rows[0]["adj_close"], rows[0]["adjustment_factor"]) == (10.0, 0.25)
    assert (rows[2]["adj_close"], rows[2]["adjustment_factor"]) == (12.0, 0.25)


def test_a_run_without_adjusted_bars_keeps_its_closes_and_warns(spark):
    reqs = [(1, 10, "SPY", "TRADES", "ok"), (2, 10, "SPY", "ADJUSTED_LAST", "empty")]
    bars = bars_frame(spark, [(7, 1, "SPY", "TRADES", "20250605", 51.5)])
    requests = requests_frame(spark, reqs)
    ingested = I.ingest_bars(bars, requests, keep_order=True)
    assert [r["adj_close"] for r in ingested.collect()] == [51.5]
    report = I.run_symbol_report(ingested, I.typed_feed_rows(bars, requests), requests).first()
    assert report["adjustment_method"] == "none" and report["warning"] == "empty_feed" and report["succeeded"]


def test_repeated_adjusted_dates_do_not_multiply_rows(spark):
    rows = ingest(spark, [
        (1, 1, "SPY", "TRADES", "20260224", 100.0),
        (2, 2, "SPY", "ADJUSTED_LAST", "20260224", 95.0, None, None, None, None, None, "a.csv", 1),
        (3, 2, "SPY", "ADJUSTED_LAST", "20260224", 96.0, None, None, None, None, None, "b.csv", 1),
    ]).collect()
    assert len(rows) == 1 and rows[0]["adj_close"] == 96.0


def test_bad_rows_are_quarantined_with_first_reason(spark):
    bars = bars_frame(spark, [
        (1, 1, None, "TRADES", "20260224", 100.0),
        (2, 1, " \t", "TRADES", "N/A", 100.0),
        (3, 1, "SPY", "TRADES", "20230231", 100.0),
        (4, 1, "SPY", "TRADES", " 2026-02-25 ", float("nan")),
        (5, 1, "SPY", "TRADES", "2026-02-26", 100.0),
    ])
    got = {r["row_id"]: r["reason"] for r in I.quarantine(bars).collect()}
    assert got == {1: "bad_symbol", 2: "bad_symbol", 3: "bad_date", 4: "missing_price"}
    kept = I.ingest_bars(bars, requests_frame(spark, REQS)).collect()
    assert [(r["row_id"], r["date"]) for r in kept] == [(5, dt.date(2026, 2, 26))]


def test_quality_law_on_landed_tables(spark, tables_dir):
    r = FJ.load_cleaning(spark, tables_dir).summary().first()
    assert r["source_rows"] - r["duplicate_rows_removed"] - r["invalid_rows_removed"] == r["aligned_rows"] - r["missing_bar_rows"]
