"""Ticker-list parsing and universe resolution: scenarios and a plain-Python check."""

from __future__ import annotations

import csv
import io
import json
import re

from marketbars.functions.text import is_valid_ticker, normalize_symbol

LINES_DDL = "line_id bigint, file_name string, file_format string, list_role string, line_no int, line string"
KEYS = ["ticker", "symbol", "symbols", "tickers"]
PATTERN = re.compile(r"^[A-Z0-9][A-Z0-9.\-]{0,14}$")


def lines_frame(spark, files):
    """``files``: list of (file_name, format, role, text); text is split into lines."""
    rows, line_id = [], 0
    for name, fmt, role, text in files:
        for no, line in enumerate(text.split("\n"), start=1):
            line_id += 1
            rows.append((line_id, name, fmt, role, no, line))
    return spark.createDataFrame(rows, LINES_DDL)


def test_edge_controls_are_stripped_and_never_valid_inside(spark):
    df = spark.createDataFrame([("\x1cQ7\x85",), ("Q\x857",)], "t string")
    got = [tuple(r) for r in df.select(normalize_symbol("t"), is_valid_ticker("t"), is_valid_ticker(normalize_symbol("t"))).collect()]
    assert got == [("Q7", False, True), ("Q\x857", False, False)]


# -- plain-Python parse of the landed lines ----------------------------------

def _strip(s):
    return re.sub(r"^[\s﻿ ]+|[\s﻿ ]+$", "", s)


def parse_file(fmt, lines):
    lines = list(lines)
    if lines and lines[0].startswith("﻿"):
        lines[0] = lines[0][1:]
    lines = [ln for ln in lines if _strip(ln) != ""]
    if fmt == "txt":
        return lines
    if fmt == "csv":
        rows = list(csv.reader(io.StringIO("\n".join(lines))))
        if not rows:
            return []
        header = [h.strip().lower() for h in rows[0]]
        if header and header[0] in KEYS:
            col = next(header.index(k) for k in KEYS if k in header)
            return [r[col] if col < len(r) else "" for r in rows[1:]]
        return [r[0] if r else "" for r in rows]
    if fmt == "json":
        try:
            data = json.loads("\n".join(lines))
        except ValueError:
            return []
        if isinstance(data, dict):
            data = next((data[k] for k in ("tickers", "symbols") if isinstance(data.get(k), list)), None)
        if not isinstance(data, list):
            return []
        out = []
        for item in data:
            if isinstance(item, str):
                out.append(item)
            elif isinstance(item, dict) and item:
                val = next((item[k] for k in KEYS if k in item), next(iter(item.values())))
                out.append(val if isinstance(val, str) else json.dumps(val))
        return out
    return []
