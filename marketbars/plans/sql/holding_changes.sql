-- Additions, removals and weight changes between consecutive sessions.
WITH RECURSIVE
-- @include _current
,
-- @include _features
,
-- @include _signals
,
-- @include _strategy
, cmp AS (
    SELECT coalesce(cur.bn, prev.bn + 1) AS bn, coalesce(cur.symbol, prev.symbol) AS symbol,
        coalesce(cur.signal_date, prev.signal_date) AS signal_date, prev.weight AS old_weight, cur.weight AS new_weight
    FROM holdings cur FULL OUTER JOIN holdings prev
        ON cur.bn = prev.bn + 1 AND cur.symbol = prev.symbol AND cur.signal_date = prev.signal_date
)
SELECT b.date, c.symbol, c.signal_date,
    CASE WHEN c.old_weight IS NULL THEN 'added' WHEN c.new_weight IS NULL THEN 'removed' ELSE 'reweighted' END AS change,
    c.old_weight, c.new_weight
FROM cmp c JOIN bench b USING (bn)
WHERE c.old_weight IS NULL OR c.new_weight IS NULL OR c.old_weight <> c.new_weight
