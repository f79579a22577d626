-- Latest real session per symbol with its signal states.
WITH RECURSIVE
-- @include _current
,
-- @include _features
,
-- @include _signals
, r AS (
    SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY date DESC) AS rn
    FROM sig WHERE NOT coalesce(is_missing_bar, false)
)
SELECT symbol, date, adj_close, regime_on, trend_eligible, is_setup, is_entry, roc63 FROM r WHERE rn = 1
