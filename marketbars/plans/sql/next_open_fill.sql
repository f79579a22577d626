-- Each selected signal filled at the next real session's adjusted open.
WITH RECURSIVE
-- @include _current
,
-- @include _features
,
-- @include _signals
,
-- @include _strategy
SELECT symbol, signal_date, fill_date, fill_price FROM fills
