-- Entry signals.
WITH RECURSIVE
-- @include _current
,
-- @include _features
,
-- @include _signals
SELECT symbol, date, rsi14, adj_close, ema20 FROM sig WHERE is_entry
