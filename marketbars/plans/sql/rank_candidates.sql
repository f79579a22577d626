-- The ten strongest entries per date by rate of change.
WITH RECURSIVE
-- @include _current
,
-- @include _features
,
-- @include _signals
, r AS (
    SELECT symbol, date, roc63,
        CAST(row_number() OVER (PARTITION BY date ORDER BY roc63 DESC NULLS LAST, symbol ASC) AS INTEGER) AS rank
    FROM sig WHERE is_entry
)
SELECT * FROM r WHERE rank <= 10
