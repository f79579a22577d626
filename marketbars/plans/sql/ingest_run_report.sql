-- Per run and requested symbol: ingested rows, method, success and warning.
WITH
-- @include _ingested
, req AS (
    SELECT DISTINCT run_id, upper(regexp_replace(symbol, '^[\s\p{Z}\x{FEFF}]+|[\s\p{Z}\x{FEFF}]+$', '', 'g')) AS symbol
    FROM feed_requests
), per AS (
    SELECT run_id, symbol, count(*) AS trade_rows, max(adjustment_method) AS method FROM ingested GROUP BY run_id, symbol
), adj_req AS (
    SELECT run_id, symbol, status FROM (
        SELECT run_id, upper(regexp_replace(symbol, '^[\s\p{Z}\x{FEFF}]+|[\s\p{Z}\x{FEFF}]+$', '', 'g')) AS symbol, status,
            row_number() OVER (PARTITION BY run_id, upper(regexp_replace(symbol, '^[\s\p{Z}\x{FEFF}]+|[\s\p{Z}\x{FEFF}]+$', '', 'g'))
                ORDER BY requested_at DESC, request_id DESC) AS rn
        FROM feed_requests WHERE what_to_show = 'ADJUSTED_LAST'
    ) WHERE rn = 1
), adj_rows AS (
    SELECT run_id, symbol, count(*) AS n FROM kept WHERE what_to_show = 'ADJUSTED_LAST' GROUP BY run_id, symbol
)
SELECT q.run_id, q.symbol, CAST(coalesce(p.trade_rows, 0) AS BIGINT) AS trade_rows,
    coalesce(p.trade_rows, 0) > 0 AS succeeded,
    coalesce(p.method, 'none') AS adjustment_method,
    CASE WHEN coalesce(p.method, 'none') <> 'none' OR coalesce(p.trade_rows, 0) = 0 THEN NULL
         WHEN a.status IS NULL OR a.status = 'error' THEN 'failed_feed'
         WHEN a.status = 'empty' OR coalesce(n.n, 0) = 0 THEN 'empty_feed'
         ELSE 'no_overlap' END AS warning
FROM req q
LEFT JOIN per p USING (run_id, symbol)
LEFT JOIN adj_req a USING (run_id, symbol)
LEFT JOIN adj_rows n USING (run_id, symbol)
