"""Lenient parsing of landed values: bad input becomes null, never an error."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from marketbars.functions.text import strip_edges


def parse_bar_date(col: Column | str) -> Column:
    """Parse a session date written as ``yyyyMMdd`` or ``yyyy-MM-dd``.

    Edge whitespace is removed first. Impossible dates such as ``20230231``,
    other layouts, blanks and nulls give null.
    """
    s = strip_edges(col)
    return (
        F.when(s.rlike(r"^[0-9]{8}$"), F.try_to_date(s, "yyyyMMdd"))
        .when(s.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.try_to_date(s, "yyyy-MM-dd"))
    )


def nan_to_null(col: Column | str) -> Column:
    """Turn NaN into null so comparisons such as ``x > 0`` treat it as missing."""
    c = F.col(col) if isinstance(col, str) else col
    c = c.cast("double")
    return F.nanvl(c, F.lit(None).cast("double"))
