-- Regime, trend, setups, entries and momentum over the features.
regime AS (
    SELECT date, adj_close AS benchmark_adj_close, sma200 AS benchmark_sma200,
        adj_close IS NOT NULL AND sma200 IS NOT NULL AS regime_known,
        adj_close IS NOT NULL AND sma200 IS NOT NULL AND adj_close > sma200 AS regime_on
    FROM feat WHERE symbol = 'SPY'
), sig0 AS (
    SELECT f.*, coalesce(g.regime_known, false) AS regime_known, coalesce(g.regime_on, false) AS regime_on,
        g.benchmark_adj_close, g.benchmark_sma200,
        f.adj_close IS NOT NULL AND f.sma200 IS NOT NULL AND f.sma50 IS NOT NULL AS trend_known,
        coalesce(f.adj_close IS NOT NULL AND f.sma200 IS NOT NULL AND f.sma50 IS NOT NULL
            AND f.adj_close > f.sma200 AND f.sma50 > f.sma200, false) AS trend_eligible,
        min(f.rsi14) OVER (PARTITION BY f.symbol ORDER BY f.date ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) AS min_rsi,
        f.adj_close / nullif(lag(f.adj_close, 63) OVER (PARTITION BY f.symbol ORDER BY f.date), 0) - 1 AS roc63
    FROM feat f LEFT JOIN regime g USING (date)
), sig1 AS (
    SELECT *, coalesce(min_rsi < 35 AND adj_close < ema20 AND NOT coalesce(is_missing_bar, false), false) AS is_setup
    FROM sig0
), sig AS (
    SELECT *, coalesce(lag(is_setup) OVER (PARTITION BY symbol ORDER BY date) AND rsi14 >= 45 AND adj_close > ema20
        AND regime_on AND trend_eligible, false) AS is_entry
    FROM sig1
)
