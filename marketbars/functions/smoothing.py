"""Recursive exponential smoothing per series, the one step without a Spark built-in.

The smoother is the adjust-free exponential average used by EMA, Wilder RSI and
Wilder ATR:

* the state ``m`` starts at the first non-null value;
* a value ``x`` that follows ``g`` null rows gives ``m = (k*m + a*x) / (k + a)``
  with ``k = (1 - a) ** (g + 1)``, which is ``(1 - a)*m + a*x`` without a gap;
* a null row repeats ``m``;
* the output is null until ``warmup`` non-null values have been seen, and a gap
  does not restart that count.

Window frames cannot refer to their own output, so the recursion runs in one
``applyInArrow`` pass per symbol. All other columns pass through
unchanged, so no join is needed to bring the results back. One group is one
symbol's series, whose length is bounded by the number of sessions in the
history (about 25,000 for a century of daily bars), so groups stay small.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import types as T


@dataclass(frozen=True)
class Smoothing:
    """One smoothed output: ``target = smoother(source, alpha, warmup)``."""

    source: str
    target: str
    alpha: float
    warmup: int


@dataclass(frozen=True)
class WindowMean:
    """The mean of the last ``size`` rows of ``source``, null unless all are non-null.

    It equals :func:`marketbars.functions.windows.full_window_mean` to the last bit, but adds up whole
    series at once, where a window goes through all ``size`` rows again for each row.
    """

    source: str
    target: str
    size: int

    def of(self, values: pa.ChunkedArray) -> pa.Array:
        filled = pc.fill_null(values.cast(pa.float64(), safe=False), 0.0).to_numpy()
        seen = np.concatenate([[0], np.cumsum(pc.is_valid(values).to_numpy())])
        means, full = np.zeros(len(filled)), np.zeros(len(filled), bool)
        if len(filled) >= self.size:
            total = means[self.size - 1 :]
            for k in range(self.size):  # oldest first, as a window adds them
                total += filled[k : k + len(total)]
            total /= self.size
            full[self.size - 1 :] = seen[self.size :] - seen[: -self.size] == self.size
        return pa.array(means, mask=~full)


def wilder(source: str, target: str, period: int) -> Smoothing:
    """Wilder smoothing, ``a = 1/n``."""
    return Smoothing(source, target, 1.0 / period, period)


def exponential(source: str, target: str, period: int) -> Smoothing:
    """Classic EMA weight, ``a = 2/(n+1)``."""
    return Smoothing(source, target, 2.0 / (period + 1), period)


def smooth_per_series(
    df: DataFrame,
    specs: list[Smoothing],
    means: list[WindowMean] | None = None,
    key: str = "symbol",
    order: str = "date",
) -> DataFrame:
    """Add one column per window mean and smoothed column, computed per ``key`` in ``order``.

    Rows keep every input column. Row order inside a group is not guaranteed by
    Spark, so the function sorts each group itself.
    """
    if not specs and not means:
        return df
    means = means or []
    plan = [(s.source, s.target, float(s.alpha), int(s.warmup)) for s in specs]
    out_schema = T.StructType(
        list(df.schema.fields) + [T.StructField(t, T.DoubleType(), True) for t in [m.target for m in means] + [s.target for s in specs]]
    )

    # Only the columns averaged here leave Arrow, so all others pass through bit by bit.
    def smooth_group(table: pa.Table) -> pa.Table:
        table = table.take(pc.sort_indices(table[order]))
        for mean in means:
            table = table.append_column(mean.target, mean.of(table[mean.source]))
        for source, target, alpha, warmup in plan:
            values = table[source].cast(pa.float64()).to_pandas()
            smooth = values.ewm(alpha=alpha, adjust=False, min_periods=warmup, ignore_na=False).mean()
            table = table.append_column(target, pa.array(smooth, pa.float64(), from_pandas=True))
        return table

    return df.groupBy(key).applyInArrow(smooth_group, schema=out_schema)
