-- Symbol-dates that are trend eligible on dates when the benchmark regime is on.
WITH cur AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (
            PARTITION BY symbol, date
            ORDER BY pulled_at_utc IS NULL, pulled_at_utc DESC, file_name DESC, row_no DESC, panel_row_id DESC
        ) AS rn
        FROM panel_bars
    ) WHERE rn = 1
), f AS (
    SELECT symbol, date, adj_close,
        CASE WHEN NOT coalesce(is_missing_bar, false) AND count(adj_close) OVER w200 = 200
             THEN avg(adj_close) OVER w200 END AS sma200,
        CASE WHEN NOT coalesce(is_missing_bar, false) AND count(adj_close) OVER w50 = 50
             THEN avg(adj_close) OVER w50 END AS sma50
    FROM cur
    WINDOW w200 AS (PARTITION BY symbol ORDER BY date ROWS BETWEEN 199 PRECEDING AND CURRENT ROW),
           w50 AS (PARTITION BY symbol ORDER BY date ROWS BETWEEN 49 PRECEDING AND CURRENT ROW)
), regime AS (
    SELECT date, adj_close IS NOT NULL AND sma200 IS NOT NULL AND adj_close > sma200 AS regime_on
    FROM f WHERE symbol = 'SPY'
)
SELECT f.symbol, f.date, f.adj_close, f.sma200, f.sma50
FROM f JOIN regime USING (date)
WHERE regime.regime_on
  AND f.adj_close IS NOT NULL AND f.sma200 IS NOT NULL AND f.sma50 IS NOT NULL
  AND f.adj_close > f.sma200 AND f.sma50 > f.sma200
