"""Builders of small landed-feed tables for tests (all values made up)."""

from __future__ import annotations

import datetime as dt

from marketbars.sources.tables import FEED_BARS, FEED_REQUESTS

PULL = dt.datetime(2026, 3, 1, 12, 0, 0)


def requests_frame(spark, rows):
    """rows: (request_id, run_id, symbol, what_to_show, status)."""
    full = [
        (rid, run, sym, feed, "5 Y", "1 day", True, PULL, PULL, status, 1, None)
        for rid, run, sym, feed, status in rows
    ]
    return spark.createDataFrame(full, FEED_REQUESTS)


def bars_frame(spark, rows):
    """rows: (row_id, request_id, symbol, feed, bar_date, close[, open, high, low, volume, pulled, file, row_no]).

    Missing prices lie around the close: it opens 1% lower, in a range from 3% below to 2% above. Each row has a volume of its own.
    """
    full = []
    for r in rows:
        row_id, req, sym, feed, day, close = r[:6]
        rest = list(r[6:]) + [None] * (7 - len(r[6:]))
        o, h, lo, v, pulled, file_name, row_no = rest
        around = lambda price, share: price if price is not None or close is None else close * share
        full.append(
            (
                row_id, req, sym, feed, day,
                around(o, 0.99), around(h, 1.02), around(lo, 0.97),
                None if close is None else float(close),
                v if v is not None else 300 + row_id % 100,
                "SMART", "USD",
                pulled if pulled is not None else PULL,
                file_name or f"landing/{feed}/{sym}.csv",
                row_no if row_no is not None else row_id,
            )
        )
    return spark.createDataFrame(full, FEED_BARS)
