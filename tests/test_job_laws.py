"""Jobs without reference SQL, checked against plain Python over their inputs or
against laws they must keep."""

from __future__ import annotations

import bisect
import datetime as dt
import math
from collections import defaultdict

from pyspark.sql import functions as F

from marketbars.plans import feed_jobs as FJ
from marketbars.plans import panel_jobs as PJ


def test_return_quantiles_ranks_within_one_percent(spark, tables_dir):
    got = {r.symbol: r for r in FJ.return_quantiles(spark, tables_dir).collect()}
    returns = defaultdict(list)
    valid = FJ.load_cleaning(spark, tables_dir).valid.where(F.col("daily_return").isNotNull())
    for r in valid.select("symbol", "daily_return").collect():
        returns[r.symbol].append(r.daily_return)
    assert set(got) == set(returns)
    for symbol, values in returns.items():
        values.sort()
        n = len(values)
        assert got[symbol].returns == n
        for p, v in ((0.01, got[symbol].p01), (0.5, got[symbol].p50), (0.99, got[symbol].p99)):
            exact = max(1, math.ceil(p * n))
            lo, hi = bisect.bisect_left(values, v) + 1, bisect.bisect_right(values, v)
            assert lo <= hi, f"{symbol} p{p}: {v} is not one of the returns"
            assert lo - 0.01 * n - 1 <= exact <= hi + 0.01 * n + 1, (symbol, p, v, exact, lo, hi)


def test_signals_have_no_look_ahead(spark, tables_dir):
    cutoff = dt.date(2024, 6, 28)
    cols = ["symbol", "date", "regime_on", "trend_eligible", "is_setup", "is_entry", "roc63"]
    early = PJ.load_signals(spark, tables_dir, cutoff=cutoff).select(*cols)
    full = PJ.load_signals(spark, tables_dir).where(F.col("date") <= F.lit(cutoff)).select(*cols)
    assert early.count() > 0
    assert early.exceptAll(full).count() == 0 and full.exceptAll(early).count() == 0
