-- First exit of each fill and its next-open exit fill.
WITH RECURSIVE
-- @include _current
,
-- @include _features
,
-- @include _signals
,
-- @include _strategy
SELECT * FROM exits
