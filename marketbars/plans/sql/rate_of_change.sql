-- 63-row rate of change of adjusted close.
WITH RECURSIVE
-- @include _current
,
-- @include _features
,
-- @include _signals
SELECT symbol, date, roc63 FROM sig
