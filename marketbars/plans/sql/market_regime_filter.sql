-- Every feature row with the regime of its date.
WITH RECURSIVE
-- @include _current
,
-- @include _features
,
-- @include _signals
SELECT f.symbol, f.date, f.adj_close, f.sma200, f.sma50,
    coalesce(g.regime_known, false) AS regime_known, coalesce(g.regime_on, false) AS regime_on,
    g.benchmark_adj_close, g.benchmark_sma200, 'SPY' AS regime_benchmark_symbol,
    f.open, f.high, f.low, f.close, f.volume, f.is_missing_bar, f.pulled_at_utc, f.adj_high, f.adj_low,
    f.ema20, f.rsi14, f.atr14, f.rolling_high_20, f.volume_sma50, f.indicator_ready
FROM feat f LEFT JOIN regime g USING (date)
