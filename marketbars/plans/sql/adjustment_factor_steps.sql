-- Steps in the adjustment factor between consecutive sessions of adjusted symbols.
WITH
-- @include _ingested
, latest AS (
    SELECT symbol, date, adjustment_factor FROM (
        SELECT *, row_number() OVER (PARTITION BY symbol, date
            ORDER BY pulled_at_utc DESC NULLS LAST, file_name DESC, row_no DESC, row_id DESC) AS rn
        FROM ingested WHERE adjustment_method <> 'none'
    ) WHERE rn = 1
), s AS (
    SELECT symbol, date, lag(date) OVER w AS prev_date, lag(adjustment_factor) OVER w AS prev_factor,
        adjustment_factor AS factor
    FROM latest WINDOW w AS (PARTITION BY symbol ORDER BY date)
)
SELECT symbol, date, prev_date, prev_factor, factor, prev_factor / factor - 1 AS step
FROM s WHERE NOT isnan(abs(factor / prev_factor - 1)) AND abs(factor / prev_factor - 1) > 0.001
