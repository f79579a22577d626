-- Pullback setups.
WITH RECURSIVE
-- @include _current
,
-- @include _features
,
-- @include _signals
SELECT symbol, date, min_rsi, adj_close, ema20 FROM sig WHERE is_setup
