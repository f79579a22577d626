"""Safe arithmetic that never raises under ANSI mode."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_finite(col: Column) -> Column:
    """True for a non-null value that is neither NaN nor infinite."""
    return (
        col.isNotNull()
        & ~F.isnan(col)
        & (col != F.lit(float("inf")))
        & (col != F.lit(float("-inf")))
    )


def safe_ratio(num: Column | str, den: Column | str, default: float = 1.0) -> Column:
    """``num / den``, or ``default`` when either side is null, the divisor is zero
    or the result is not finite."""
    n = F.col(num) if isinstance(num, str) else num
    d = F.col(den) if isinstance(den, str) else den
    r = F.try_divide(n.cast("double"), d.cast("double"))
    return F.when(is_finite(r), r).otherwise(F.lit(default))


def ieee_divide(num: Column | str, den: Column | str) -> Column:
    """``num / den`` with IEEE results for a zero divisor (signed infinity, or NaN
    for ``0/0``) instead of an ANSI error; null when either side is null."""
    n = (F.col(num) if isinstance(num, str) else num).cast("double")
    d = (F.col(den) if isinstance(den, str) else den).cast("double")
    return (
        F.when(n.isNull() | d.isNull(), F.lit(None).cast("double"))
        .when(d != 0, n / d)
        .when(n > 0, F.lit(float("inf")))
        .when(n < 0, F.lit(float("-inf")))
        .otherwise(F.lit(float("nan")))
    )
