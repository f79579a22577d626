-- Indicators over the current panel; the smoother runs as a recursion over row numbers.
fb AS (
    SELECT *, high * r AS adj_high, low * r AS adj_low FROM (
        SELECT symbol, date, open, high, low, close, adj_close, volume, is_missing_bar, pulled_at_utc,
            CASE WHEN close <> 0 AND isfinite(adj_close / close) THEN adj_close / close ELSE 1.0 END AS r
        FROM cur
    )
), fw AS (
    SELECT *,
        row_number() OVER w AS i,
        lag(adj_close) OVER w AS prev_close,
        CASE WHEN count(adj_close) OVER w200 = 200 THEN avg(adj_close) OVER w200 END AS sma200_raw,
        CASE WHEN count(adj_close) OVER w50 = 50 THEN avg(adj_close) OVER w50 END AS sma50_raw,
        CASE WHEN count(volume) OVER w50 = 50 THEN avg(volume) OVER w50 END AS volume_sma50_raw,
        CASE WHEN count(adj_high) OVER w20 = 20 THEN max(adj_high) OVER w20 END AS rolling_high_20_raw
    FROM fb
    WINDOW w AS (PARTITION BY symbol ORDER BY date),
        w200 AS (PARTITION BY symbol ORDER BY date ROWS BETWEEN 199 PRECEDING AND CURRENT ROW),
        w50 AS (PARTITION BY symbol ORDER BY date ROWS BETWEEN 49 PRECEDING AND CURRENT ROW),
        w20 AS (PARTITION BY symbol ORDER BY date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW)
), fx AS (
    SELECT *,
        CASE WHEN adj_close - prev_close > 0 THEN adj_close - prev_close WHEN adj_close - prev_close IS NOT NULL THEN 0.0 END AS gain,
        CASE WHEN adj_close - prev_close < 0 THEN prev_close - adj_close WHEN adj_close - prev_close IS NOT NULL THEN 0.0 END AS loss,
        greatest(abs(adj_high - adj_low), abs(adj_high - prev_close), abs(adj_low - prev_close)) AS tr
    FROM fw
), sm AS (
    SELECT symbol, i,
        adj_close AS e_m, CASE WHEN adj_close IS NULL THEN 0 ELSE 1 END AS e_n, 1.0::DOUBLE AS e_w,
        gain AS g_m, CASE WHEN gain IS NULL THEN 0 ELSE 1 END AS g_n, 1.0::DOUBLE AS g_w,
        loss AS l_m, CASE WHEN loss IS NULL THEN 0 ELSE 1 END AS l_n, 1.0::DOUBLE AS l_w,
        tr AS t_m, CASE WHEN tr IS NULL THEN 0 ELSE 1 END AS t_n, 1.0::DOUBLE AS t_w
    FROM fx WHERE i = 1
    UNION ALL
    SELECT x.symbol, x.i,
        CASE WHEN s.e_m IS NULL THEN x.adj_close WHEN x.adj_close IS NULL THEN s.e_m
             ELSE (s.e_w * (1 - 2.0/21) * s.e_m + (2.0/21) * x.adj_close) / (s.e_w * (1 - 2.0/21) + 2.0/21) END,
        s.e_n + CASE WHEN x.adj_close IS NULL THEN 0 ELSE 1 END,
        CASE WHEN s.e_m IS NULL OR x.adj_close IS NOT NULL THEN 1.0 ELSE s.e_w * (1 - 2.0/21) END,
        CASE WHEN s.g_m IS NULL THEN x.gain WHEN x.gain IS NULL THEN s.g_m
             ELSE (s.g_w * (1 - 1.0/14) * s.g_m + (1.0/14) * x.gain) / (s.g_w * (1 - 1.0/14) + 1.0/14) END,
        s.g_n + CASE WHEN x.gain IS NULL THEN 0 ELSE 1 END,
        CASE WHEN s.g_m IS NULL OR x.gain IS NOT NULL THEN 1.0 ELSE s.g_w * (1 - 1.0/14) END,
        CASE WHEN s.l_m IS NULL THEN x.loss WHEN x.loss IS NULL THEN s.l_m
             ELSE (s.l_w * (1 - 1.0/14) * s.l_m + (1.0/14) * x.loss) / (s.l_w * (1 - 1.0/14) + 1.0/14) END,
        s.l_n + CASE WHEN x.loss IS NULL THEN 0 ELSE 1 END,
        CASE WHEN s.l_m IS NULL OR x.loss IS NOT NULL THEN 1.0 ELSE s.l_w * (1 - 1.0/14) END,
        CASE WHEN s.t_m IS NULL THEN x.tr WHEN x.tr IS NULL THEN s.t_m
             ELSE (s.t_w * (1 - 1.0/14) * s.t_m + (1.0/14) * x.tr) / (s.t_w * (1 - 1.0/14) + 1.0/14) END,
        s.t_n + CASE WHEN x.tr IS NULL THEN 0 ELSE 1 END,
        CASE WHEN s.t_m IS NULL OR x.tr IS NOT NULL THEN 1.0 ELSE s.t_w * (1 - 1.0/14) END
    FROM sm s JOIN fx x ON x.symbol = s.symbol AND x.i = s.i + 1
), fs AS (
    SELECT fx.*,
        CASE WHEN sm.e_n >= 20 THEN sm.e_m END AS ema20_raw,
        CASE WHEN sm.g_n >= 14 AND sm.l_n >= 14 THEN
            CASE WHEN sm.l_m = 0 THEN 100.0 ELSE 100.0 - 100.0 / (1.0 + sm.g_m / sm.l_m) END END AS rsi14_raw,
        CASE WHEN sm.t_n >= 14 THEN sm.t_m END AS atr14_raw
    FROM fx JOIN sm USING (symbol, i)
), feat AS (
    SELECT symbol, date, open, high, low, close, adj_close, volume, is_missing_bar, pulled_at_utc, adj_high, adj_low,
        CASE WHEN NOT coalesce(is_missing_bar, false) THEN sma200_raw END AS sma200,
        CASE WHEN NOT coalesce(is_missing_bar, false) THEN sma50_raw END AS sma50,
        CASE WHEN NOT coalesce(is_missing_bar, false) THEN ema20_raw END AS ema20,
        CASE WHEN NOT coalesce(is_missing_bar, false) THEN rsi14_raw END AS rsi14,
        CASE WHEN NOT coalesce(is_missing_bar, false) THEN atr14_raw END AS atr14,
        CASE WHEN NOT coalesce(is_missing_bar, false) THEN rolling_high_20_raw END AS rolling_high_20,
        CASE WHEN NOT coalesce(is_missing_bar, false) THEN volume_sma50_raw END AS volume_sma50,
        NOT coalesce(is_missing_bar, false) AND sma200_raw IS NOT NULL AND sma50_raw IS NOT NULL
            AND ema20_raw IS NOT NULL AND rsi14_raw IS NOT NULL AND atr14_raw IS NOT NULL
            AND rolling_high_20_raw IS NOT NULL AND volume_sma50_raw IS NOT NULL AS indicator_ready,
        tr
    FROM fs
)
