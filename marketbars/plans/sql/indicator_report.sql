-- Feature and ready rows per symbol plus a total row.
WITH RECURSIVE
-- @include _current
,
-- @include _features
SELECT symbol, CAST(count(*) AS BIGINT) AS total_rows,
    CAST(count(*) FILTER (WHERE indicator_ready) AS BIGINT) AS indicator_ready_rows,
    min(date) FILTER (WHERE indicator_ready) AS first_ready_date
FROM feat GROUP BY ROLLUP (symbol)
