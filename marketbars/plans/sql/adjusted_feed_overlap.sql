-- Trade against adjusted feed coverage per run and symbol.
WITH
-- @include _ingested
, d AS (
    SELECT run_id, symbol, date,
        count(*) FILTER (WHERE what_to_show = 'TRADES') AS t,
        count(*) FILTER (WHERE what_to_show = 'ADJUSTED_LAST') AS a
    FROM kept GROUP BY run_id, symbol, date
)
SELECT run_id, symbol,
    CAST(count(*) FILTER (WHERE t > 0) AS BIGINT) AS trade_dates,
    CAST(count(*) FILTER (WHERE a > 0) AS BIGINT) AS adjusted_dates,
    CAST(count(*) FILTER (WHERE t > 0 AND a > 0) AS BIGINT) AS matched_dates,
    CAST(count(*) FILTER (WHERE t = 0 AND a > 0) AS BIGINT) AS adjusted_only_dates,
    CAST(count(*) FILTER (WHERE a > 1) AS BIGINT) AS repeated_adjusted_dates
FROM d GROUP BY run_id, symbol
