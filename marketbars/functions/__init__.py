"""Column expressions shared by the operators: text, parsing, ratios and windows."""

from marketbars.functions.text import normalize_symbol, strip_edges, is_valid_ticker
from marketbars.functions.parse import parse_bar_date, nan_to_null
from marketbars.functions.ratios import safe_ratio
from marketbars.functions.windows import series_window, trailing, full_window_mean, full_window_max

__all__ = [
    "normalize_symbol",
    "strip_edges",
    "is_valid_ticker",
    "parse_bar_date",
    "nan_to_null",
    "safe_ratio",
    "series_window",
    "trailing",
    "full_window_mean",
    "full_window_max",
]
