"""Version selection: one row per key chosen by an explicit order.

Both rules aggregate with ``max`` over a struct whose leading fields are the
ordering key. That is a hash aggregate with map-side partial aggregation, so
many copies of one key (re-pulls, re-landed files) collapse before the
shuffle instead of landing in one task, unlike ``row_number`` over a window.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def pick_max(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    keep: Sequence[str],
    extra: dict[str, Column] | None = None,
) -> DataFrame:
    """Per ``keys``, keep the ``keep`` columns of the row with the greatest ``order``.

    ``order`` columns are compared left to right; they should be non-null (wrap
    nullable ones, see :func:`nulls_lose`). ``extra`` maps output names to
    aggregates computed over all rows of the key in the same aggregation.
    """
    extra = extra or {}
    order_fields = [c.alias(f"_o{i}") for i, c in enumerate(order)]
    payload = [F.col(c).alias(c) for c in keep]
    best = F.max(F.struct(*order_fields, F.struct(*payload).alias("_row"))).alias("_best")
    agg = df.groupBy(*keys).agg(best, *[a.alias(n) for n, a in extra.items()])
    kept = [F.col(f"_best._row.{c}").alias(c) for c in keep if c not in keys]
    return agg.select(*keys, *kept, *extra.keys())


def nulls_lose(col: Column | str) -> list[Column]:
    """Order fields that rank a null below every value: ``(is_not_null, value)``."""
    c = F.col(col) if isinstance(col, str) else col
    return [c.isNotNull(), c]


def nulls_win(col: Column | str) -> list[Column]:
    """Order fields that rank a null above every value (the original cache rule)."""
    c = F.col(col) if isinstance(col, str) else col
    return [c.isNull(), c]
