"""Text rules for symbols and tickers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Edge characters removed from symbols and tickers: ASCII whitespace (space, tab,
# line feed, vertical tab, form feed, carriage return), the control characters that
# separate files, groups, records and units, next line, the Unicode space and
# line separators (no-break space, ogham space mark, en quad to hair space,
# line and paragraph separators, narrow no-break space, medium mathematical
# space, ideographic space) and the byte-order mark.
EDGE_CHARS = (
    " \t\n\x0b\x0c\r\x1c\x1d\x1e\x1f\x85"
    "\u00a0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
    "\ufeff"
)

# A valid ticker: an ASCII letter or digit, then up to 14 letters, digits, dots or dashes.
# ``\z`` is the very end; ``$`` also matches before a final line end.
TICKER_PATTERN = r"^[A-Z0-9][A-Z0-9.\-]{0,14}\z"


def strip_edges(col: Column | str) -> Column:
    """Remove leading and trailing whitespace, separators and byte-order marks.

    Plain ``trim`` only removes spaces; ``btrim`` with an explicit character set
    does the rest without a regular expression per row.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.btrim(c, F.lit(EDGE_CHARS))


def normalize_symbol(col: Column | str) -> Column:
    """Strip edge whitespace and upper-case; null stays null."""
    return F.upper(strip_edges(col))


def is_valid_ticker(col: Column | str) -> Column:
    """True when the normalized ticker matches the ticker pattern (null gives false)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(c.rlike(TICKER_PATTERN), F.lit(False))
