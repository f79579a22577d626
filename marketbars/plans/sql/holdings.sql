-- Held trades per benchmark session with weights.
WITH RECURSIVE
-- @include _current
,
-- @include _features
,
-- @include _signals
,
-- @include _strategy
SELECT date, symbol, signal_date, entry_date, weight, status, cash_share FROM holdings
