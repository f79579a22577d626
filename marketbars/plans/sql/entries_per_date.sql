-- Setups and entries per benchmark session.
WITH RECURSIVE
-- @include _current
,
-- @include _features
,
-- @include _signals
, c AS (SELECT date, count(*) FILTER (WHERE is_setup) AS setups, count(*) FILTER (WHERE is_entry) AS entries FROM sig GROUP BY date)
SELECT g.date, CAST(coalesce(c.setups, 0) AS BIGINT) AS setups, CAST(coalesce(c.entries, 0) AS BIGINT) AS entries, g.regime_on
FROM regime g LEFT JOIN c USING (date)
