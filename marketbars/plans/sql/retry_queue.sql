-- Symbols and feeds whose latest request returned no bars.
WITH r AS (
    SELECT *, row_number() OVER (PARTITION BY symbol, what_to_show ORDER BY requested_at DESC, request_id DESC) AS rn,
        count(*) FILTER (WHERE status = 'error') OVER (PARTITION BY symbol, what_to_show) AS failed_requests
    FROM feed_requests
)
SELECT symbol, what_to_show, status AS last_status, requested_at AS last_requested_at,
    CAST(attempts AS INTEGER) AS last_attempts, CAST(failed_requests AS BIGINT) AS failed_requests
FROM r WHERE rn = 1 AND status IN ('empty', 'error')
