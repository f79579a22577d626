-- Validity of each ingested trade bar and its first failed rule.
WITH
-- @include _ingested
SELECT row_id, rule IS NULL AS is_valid, rule AS failed_rule FROM (
    SELECT row_id,
        CASE WHEN NOT coalesce(open > 0 AND high > 0 AND low > 0 AND close > 0 AND adj_close > 0, false) THEN 'non_positive_price'
             WHEN NOT coalesce(volume >= 0, false) THEN 'negative_volume'
             WHEN NOT coalesce(high >= greatest(open, close, low), false) THEN 'high_below_range'
             WHEN NOT coalesce(low <= least(open, close, high), false) THEN 'low_above_range'
        END AS rule
    FROM ingested
)
