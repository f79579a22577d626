-- Counts of a trend run.
WITH RECURSIVE
-- @include _current
,
-- @include _features
,
-- @include _signals
SELECT CAST(count(*) AS BIGINT) AS total_rows,
    CAST(count(*) FILTER (WHERE trend_known) AS BIGINT) AS trend_known_rows,
    CAST(count(*) FILTER (WHERE trend_eligible) AS BIGINT) AS trend_eligible_rows,
    CAST(count(*) FILTER (WHERE trend_eligible AND regime_on) AS BIGINT) AS eligible_in_regime_rows
FROM sig0
