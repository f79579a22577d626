-- Span of real bars per symbol and the gaps inside it.
WITH
-- @include _current
, s AS (
    SELECT symbol, date, is_missing_bar,
        min(CASE WHEN NOT is_missing_bar THEN date END) OVER (PARTITION BY symbol) AS fb,
        max(CASE WHEN NOT is_missing_bar THEN date END) OVER (PARTITION BY symbol) AS lb,
        sum(CASE WHEN is_missing_bar THEN 0 ELSE 1 END) OVER (PARTITION BY symbol ORDER BY date ROWS UNBOUNDED PRECEDING) AS grp
    FROM cur
), runs AS (
    SELECT symbol, grp, count(*) AS n FROM s WHERE is_missing_bar AND date > fb AND date < lb GROUP BY symbol, grp
)
SELECT symbol, CAST(count(*) AS BIGINT) AS calendar_rows,
    CAST(count(*) FILTER (WHERE NOT is_missing_bar) AS BIGINT) AS bars,
    min(CASE WHEN NOT is_missing_bar THEN date END) AS first_bar_date,
    max(CASE WHEN NOT is_missing_bar THEN date END) AS last_bar_date,
    CAST(coalesce((SELECT sum(n) FROM runs r WHERE r.symbol = s.symbol), 0) AS BIGINT) AS inner_gaps,
    CAST(coalesce((SELECT max(n) FROM runs r WHERE r.symbol = s.symbol), 0) AS BIGINT) AS longest_inner_gap
FROM s GROUP BY symbol
