"""Compare a Spark result with a pandas frame from DuckDB, row for row."""

from __future__ import annotations

import numpy as np
import pandas as pd


def _normalize(pdf: pd.DataFrame) -> pd.DataFrame:
    out = pdf.copy()
    for c in out.columns:
        s = out[c]
        if isinstance(s.dtype, pd.DatetimeTZDtype):
            out[c] = s.dt.tz_convert("UTC").dt.tz_localize(None)
        elif s.dtype == object:
            sample = s.dropna()
            if len(sample) and hasattr(sample.iloc[0], "isoformat") and not isinstance(sample.iloc[0], str):
                out[c] = pd.to_datetime(s)
        if pd.api.types.is_datetime64_any_dtype(out[c]):
            out[c] = out[c].astype("datetime64[us]")
    return out


def frames_match(actual: pd.DataFrame, expected: pd.DataFrame, key: list[str], tol: float = 1e-9) -> list[str]:
    """Differences between two frames as readable lines (empty when they match)."""
    if list(actual.columns) != list(expected.columns):
        return [f"columns differ: {list(actual.columns)} vs {list(expected.columns)}"]
    a = _normalize(actual)
    e = _normalize(expected)
    problems = []
    if len(a) != len(e):
        problems.append(f"row counts differ: {len(a)} vs {len(e)}")
    sort_cols = key or list(a.columns)
    a = a.sort_values(sort_cols, kind="mergesort").reset_index(drop=True)
    e = e.sort_values(sort_cols, kind="mergesort").reset_index(drop=True)
    n = min(len(a), len(e))
    a, e = a.iloc[:n], e.iloc[:n]
    for c in a.columns:
        x, y = a[c], e[c]
        both_missing = x.isna().to_numpy() & y.isna().to_numpy()
        if pd.api.types.is_float_dtype(x) or pd.api.types.is_float_dtype(y):
            xv = pd.to_numeric(x, errors="coerce").to_numpy(dtype=float)
            yv = pd.to_numeric(y, errors="coerce").to_numpy(dtype=float)
            same = np.isclose(xv, yv, rtol=tol, atol=tol) | (np.isinf(xv) & np.isinf(yv) & (np.sign(xv) == np.sign(yv)))
        else:
            same = (x.astype(object).to_numpy() == y.astype(object).to_numpy())
        bad = ~(same | both_missing)
        for i in np.flatnonzero(bad)[:5]:
            problems.append(f"row {i} col {c}: {x.iloc[i]!r} vs {y.iloc[i]!r}")
        if len(problems) > 20:
            break
    return problems
