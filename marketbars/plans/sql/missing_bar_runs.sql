-- Runs of consecutive gap rows per symbol in the cleaned panel.
WITH
-- @include _ingested
,
-- @include _cleaning
, g AS (
    SELECT symbol, date, is_missing_bar,
        sum(CASE WHEN is_missing_bar THEN 0 ELSE 1 END) OVER (PARTITION BY symbol ORDER BY date ROWS UNBOUNDED PRECEDING) AS grp
    FROM cleaned
), runs AS (
    SELECT symbol, grp, min(date) AS first_date, max(date) AS last_date, count(*) AS sessions
    FROM g WHERE is_missing_bar GROUP BY symbol, grp
)
SELECT symbol, first_date, last_date, CAST(sessions AS BIGINT) AS sessions,
    CASE WHEN first_date = (SELECT min(date) FROM calendar) AND last_date = (SELECT max(date) FROM calendar) THEN 'all'
         WHEN first_date = (SELECT min(date) FROM calendar) THEN 'leading'
         WHEN last_date = (SELECT max(date) FROM calendar) THEN 'trailing'
         ELSE 'inner' END AS position
FROM runs
