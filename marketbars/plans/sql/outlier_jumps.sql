-- Day-over-day adjusted-close jumps above 20% in the valid last-read bars.
WITH
-- @include _ingested
,
-- @include _cleaning
, j AS (
    SELECT symbol, date,
        lag(date) OVER (PARTITION BY symbol ORDER BY date) AS prev_date,
        lag(adj_close) OVER (PARTITION BY symbol ORDER BY date) AS prev_adj_close,
        adj_close
    FROM valid
)
SELECT symbol, date, prev_date, prev_adj_close, adj_close, adj_close / prev_adj_close - 1 AS daily_return
FROM j WHERE abs(adj_close / prev_adj_close - 1) > 0.20
