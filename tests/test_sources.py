"""List files and landed extracts on storage (file contents are made up for the test)."""

from __future__ import annotations

import os
import tempfile

import pytest

from marketbars.plans.stages import resolve_universe_files, universe_stage, write_universe_snapshot
from marketbars.sources.feeds import read_landed_bars
from marketbars.sources.tables import FEED_BARS


def write(folder, name, text):
    path = os.path.join(folder, name)
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)
    return path


def test_files_resolve_like_the_landed_lines(spark):
    d = tempfile.mkdtemp(prefix="marketbars-lists-")
    base = write(d, "Members.CSV", '﻿"Ticker","Name"\n"AAPL","Apple"\n"msft","Microsoft"\n"bad!","x"\n')
    inc = write(d, "add.txt", "NVDA\n\nMETA\n")
    exc = write(d, "drop.json", '["MSFT"]')
    got = {r["ticker"]: r["status"] for r in resolve_universe_files(spark, base, inc, exc).collect()}
    assert got == {"AAPL": "valid", "MSFT": "excluded", "BAD!": "rejected", "NVDA": "valid", "META": "valid"}


def test_missing_or_unknown_files_raise(spark):
    d = tempfile.mkdtemp(prefix="marketbars-lists-")
    with pytest.raises(FileNotFoundError):
        resolve_universe_files(spark, os.path.join(d, "absent.csv"))
    with pytest.raises(ValueError):
        resolve_universe_files(spark, write(d, "list.xml", "<x/>"))


def test_universe_stage_writes_a_snapshot(spark):
    d = tempfile.mkdtemp(prefix="marketbars-lists-")
    write(d, "u.csv", "ticker\nAAPL\nMSFT\n")
    statuses, out = universe_stage(spark, {"tickers_file": "u.csv", "resolved_output_file": "snap"}, base_dir=d)
    assert sorted(r["ticker"] for r in statuses.collect()) == ["AAPL", "MSFT"]
    sections = spark.read.option("header", True).csv(f"{out}/sections")
    assert sorted((r["section"], r["ticker"], r["ordinal"]) for r in sections.collect()) == [
        ("ticker", "AAPL", "1"), ("ticker", "MSFT", "2")
    ]
    assert os.path.isdir(f"{out}/metadata")


def test_landed_csv_extract_reads_with_declared_schema(spark):
    d = tempfile.mkdtemp(prefix="marketbars-extract-")
    header = ",".join(FEED_BARS.fieldNames())
    row = "1,7,spy,TRADES,20260224,1.0,2.0,0.5,1.5,100,SMART,USD,2026-02-24T21:00:00Z,x.csv,1"
    os.makedirs(os.path.join(d, "run=1"))
    write(os.path.join(d, "run=1"), "spy.csv", header + "\n" + row + "\n")
    df = read_landed_bars(spark, d, "csv")
    assert df.schema == FEED_BARS and df.first()["volume"] == 100


def test_universe_snapshots_never_replace_each_other(spark):
    d = tempfile.mkdtemp(prefix="marketbars-lists-")
    write(d, "u.csv", "ticker\nAAPL\n")
    config = {"tickers_file": "u.csv", "resolved_output_file": "snap"}
    _, first = universe_stage(spark, config, base_dir=d)
    _, second = universe_stage(spark, config, base_dir=d)
    assert first != second and os.path.isdir(f"{first}/sections") and os.path.isdir(f"{second}/sections")
    lines = spark.createDataFrame(
        [(1, "u.csv", "csv", "base", 1, "ticker"), (2, "u.csv", "csv", "base", 2, "AAPL")],
        "line_id bigint, file_name string, file_format string, list_role string, line_no int, line string",
    )
    with pytest.raises(Exception):
        write_universe_snapshot(spark, lines, first)
