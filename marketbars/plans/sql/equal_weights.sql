-- Positions, weight and cash share per date with a holding.
WITH RECURSIVE
-- @include _current
,
-- @include _features
,
-- @include _signals
,
-- @include _strategy
SELECT date, CAST(positions AS BIGINT) AS positions, 1.0 / greatest(10, positions) AS weight,
    1.0 - positions * (1.0 / greatest(10, positions)) AS cash_share
FROM per_date
