-- Counts of the cleaning run.
WITH
-- @include _ingested
,
-- @include _cleaning
SELECT
    CAST((SELECT count(*) FROM requested) AS BIGINT) AS symbols_requested,
    CAST((SELECT count(*) FROM ingested) AS BIGINT) AS source_rows,
    CAST((SELECT count(*) FROM ingested) - (SELECT count(*) FROM last_read) AS BIGINT) AS duplicate_rows_removed,
    CAST((SELECT count(*) FROM last_checked WHERE NOT is_valid) AS BIGINT) AS invalid_rows_removed,
    CAST((SELECT count(*) FROM valid WHERE coalesce(abs(daily_return) > 0.20, false)) AS BIGINT) AS outlier_rows_flagged,
    CAST((SELECT count(*) FROM cleaned) AS BIGINT) AS aligned_rows,
    CAST((SELECT count(*) FROM cleaned WHERE is_missing_bar) AS BIGINT) AS missing_bar_rows,
    0.20::DOUBLE AS outlier_threshold
