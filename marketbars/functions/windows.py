"""Window specs for one series per symbol, where periods count rows."""

from __future__ import annotations

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F


def series_window(key: str = "symbol", order: str = "date") -> WindowSpec:
    """Rows of one symbol in date order."""
    return Window.partitionBy(key).orderBy(order)


def trailing(n: int, key: str = "symbol", order: str = "date") -> WindowSpec:
    """The ``n`` rows ending at the current one."""
    return series_window(key, order).rowsBetween(-(n - 1), 0)


def full_window_mean(col: Column | str, n: int, key: str = "symbol", order: str = "date") -> Column:
    """Mean of the last ``n`` rows, null unless all ``n`` values are non-null.

    A single gap therefore blanks ``n`` rows, and a series shorter than ``n``
    rows gives null.
    """
    c = F.col(col) if isinstance(col, str) else col
    w = trailing(n, key, order)
    return F.when(F.count(c).over(w) == n, F.avg(c.cast("double")).over(w))


def full_window_max(col: Column | str, n: int, key: str = "symbol", order: str = "date") -> Column:
    """Maximum of the last ``n`` rows with the same full-window rule."""
    c = F.col(col) if isinstance(col, str) else col
    w = trailing(n, key, order)
    return F.when(F.count(c).over(w) == n, F.max(c).over(w))
