-- Gross and net returns of closed trades after costs.
WITH RECURSIVE
-- @include _current
,
-- @include _features
,
-- @include _signals
,
-- @include _strategy
SELECT * FROM costs
