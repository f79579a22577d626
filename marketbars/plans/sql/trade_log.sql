-- One row per selected signal with its outcome.
WITH RECURSIVE
-- @include _current
,
-- @include _features
,
-- @include _signals
,
-- @include _strategy
SELECT * FROM trades
