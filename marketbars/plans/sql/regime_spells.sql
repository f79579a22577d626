-- Consecutive benchmark dates in the same regime state.
WITH RECURSIVE
-- @include _current
,
-- @include _features
,
-- @include _signals
, st AS (
    SELECT date, CASE WHEN regime_on THEN 'on' WHEN regime_known THEN 'off' ELSE 'unknown' END AS state FROM regime
), chg AS (
    SELECT *, CASE WHEN lag(state) OVER (ORDER BY date) = state THEN 0 ELSE 1 END AS changed FROM st
), ch AS (
    SELECT *, sum(changed) OVER (ORDER BY date ROWS UNBOUNDED PRECEDING) AS spell FROM chg
)
SELECT min(date) AS start_date, max(date) AS end_date, state, CAST(count(*) AS BIGINT) AS sessions
FROM ch GROUP BY spell, state
