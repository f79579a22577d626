-- Dates carrying valid bars, with bar counts and session numbers.
WITH
-- @include _ingested
,
-- @include _cleaning
SELECT date, CAST(count(DISTINCT symbol) AS BIGINT) AS symbols_with_bar,
    CAST(row_number() OVER (ORDER BY date) AS INTEGER) AS session_no
FROM valid GROUP BY date
