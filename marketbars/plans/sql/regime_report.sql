-- Row counts of a regime run and benchmark dates per state.
WITH RECURSIVE
-- @include _current
,
-- @include _features
,
-- @include _signals
SELECT CAST(count(*) AS BIGINT) AS total_rows,
    CAST(count(*) FILTER (WHERE regime_known) AS BIGINT) AS regime_known_rows,
    CAST(count(*) FILTER (WHERE regime_on) AS BIGINT) AS regime_on_rows,
    CAST((SELECT count(*) FROM regime) AS BIGINT) AS benchmark_dates,
    CAST((SELECT count(*) FROM regime WHERE regime_known) AS BIGINT) AS known_dates,
    CAST((SELECT count(*) FROM regime WHERE regime_on) AS BIGINT) AS on_dates
FROM sig0
