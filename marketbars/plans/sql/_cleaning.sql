-- Cleaning steps over ingested rows: last read per key, validity, returns, calendar, grid.
last_read AS (
    SELECT * FROM (
        SELECT *, count(*) OVER (PARTITION BY symbol, date) AS versions,
            row_number() OVER (PARTITION BY symbol, date ORDER BY file_name DESC, row_no DESC, row_id DESC) AS rn
        FROM ingested
    ) WHERE rn = 1
), last_checked AS (
    SELECT *, coalesce(open > 0 AND high > 0 AND low > 0 AND close > 0 AND adj_close > 0
        AND volume >= 0 AND high >= greatest(open, close, low) AND low <= least(open, close, high), false) AS is_valid
    FROM last_read
), valid AS (
    SELECT *, adj_close / lag(adj_close) OVER (PARTITION BY symbol ORDER BY date) - 1 AS daily_return
    FROM last_checked WHERE is_valid
), requested AS (
    SELECT DISTINCT upper(regexp_replace(symbol, '^[\s\p{Z}\x{FEFF}]+|[\s\p{Z}\x{FEFF}]+$', '', 'g')) AS symbol FROM feed_requests
), calendar AS (
    SELECT DISTINCT date FROM valid
), cleaned AS (
    SELECT q.symbol, c.date, v.open, v.high, v.low, v.close, v.adj_close, v.volume, v.adjustment_factor,
        v.adjustment_method, v.pulled_at_utc, v.daily_return,
        CASE WHEN v.symbol IS NOT NULL THEN coalesce(abs(v.daily_return) > 0.20, false) END AS is_outlier_jump,
        v.open IS NULL AS is_missing_bar
    FROM requested q CROSS JOIN calendar c
    LEFT JOIN valid v ON v.symbol = q.symbol AND v.date = c.date
)
