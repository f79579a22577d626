-- Closed trades per exit reason with win rate, mean net return and mean sessions held.
WITH RECURSIVE
-- @include _current
,
-- @include _features
,
-- @include _signals
,
-- @include _strategy
SELECT exit_reason,
    CAST(count(*) AS BIGINT) AS trades,
    count(*) FILTER (WHERE net_return > 0) / count(*) AS win_rate,
    avg(net_return) AS mean_net_return,
    CAST(avg(sessions_held) AS DOUBLE) AS mean_sessions_held
FROM trades WHERE status = 'closed'
GROUP BY exit_reason
