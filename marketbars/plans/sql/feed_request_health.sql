-- Request outcomes per run and feed.
SELECT run_id, what_to_show,
    CAST(count(*) AS BIGINT) AS requests,
    CAST(count(*) FILTER (WHERE status = 'ok') AS BIGINT) AS ok_requests,
    CAST(count(*) FILTER (WHERE status = 'empty') AS BIGINT) AS empty_requests,
    CAST(count(*) FILTER (WHERE status = 'error') AS BIGINT) AS error_requests,
    CAST(count(*) FILTER (WHERE attempts > 1) AS BIGINT) AS retried_requests,
    CAST(count(DISTINCT symbol) AS BIGINT) AS symbols,
    max(epoch(finished_at) - epoch(requested_at)) AS max_seconds,
    min(min(requested_at)) OVER (PARTITION BY run_id) AS run_started
FROM feed_requests GROUP BY run_id, what_to_show
