-- Win rate, profit factor, holding period and trades per year of closed trades.
WITH RECURSIVE
-- @include _current
,
-- @include _features
,
-- @include _signals
,
-- @include _strategy
SELECT CAST(count(*) AS BIGINT) AS closed_trades,
    CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE net_return > 0) / count(*) END AS win_rate,
    coalesce(sum(net_return) FILTER (WHERE net_return > 0), 0) / abs(sum(net_return) FILTER (WHERE net_return < 0)) AS profit_factor,
    CAST(avg(sessions_held) AS DOUBLE) AS mean_sessions_held,
    count(*) / ((SELECT count(*) FROM regime) / 252.0) AS trades_per_year
FROM trades WHERE status = 'closed'
