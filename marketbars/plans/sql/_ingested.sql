-- Both feeds typed; kept rows; one adjusted close per (symbol, date, run); ingested trade rows.
typed AS (
    SELECT b.row_id, b.request_id, r.run_id,
        upper(regexp_replace(b.symbol, '^[\s\p{Z}\x{FEFF}]+|[\s\p{Z}\x{FEFF}]+$', '', 'g')) AS symbol,
        b.what_to_show,
        CASE
            WHEN regexp_full_match(trim(b.bar_date), '[0-9]{8}') THEN CAST(try_strptime(trim(b.bar_date), '%Y%m%d') AS DATE)
            WHEN regexp_full_match(trim(b.bar_date), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(trim(b.bar_date), '%Y-%m-%d') AS DATE)
        END AS date,
        CASE WHEN isnan(b.open) THEN NULL ELSE b.open END AS open,
        CASE WHEN isnan(b.high) THEN NULL ELSE b.high END AS high,
        CASE WHEN isnan(b.low) THEN NULL ELSE b.low END AS low,
        CASE WHEN isnan(b.close) THEN NULL ELSE b.close END AS close,
        CAST(coalesce(b.volume, 0) AS BIGINT) AS volume,
        b.exchange, b.currency,
        coalesce(b.pulled_at_utc, r.requested_at) AS pulled_at_utc,
        b.file_name, b.row_no
    FROM feed_bars b LEFT JOIN feed_requests r USING (request_id)
), kept AS (
    SELECT * FROM typed
    WHERE symbol IS NOT NULL AND symbol <> '' AND date IS NOT NULL
      AND open IS NOT NULL AND high IS NOT NULL AND low IS NOT NULL AND close IS NOT NULL
), adjusted AS (
    SELECT symbol, date, run_id, close AS adjusted_close FROM (
        SELECT *, row_number() OVER (
            PARTITION BY symbol, date, run_id
            ORDER BY pulled_at_utc DESC NULLS LAST, file_name DESC, row_no DESC, row_id DESC) AS rn
        FROM kept WHERE what_to_show = 'ADJUSTED_LAST'
    ) WHERE rn = 1
), trade_rows AS (
    SELECT t.*, a.adjusted_close, coalesce(a.adjusted_close, t.close) AS adj_close,
        bool_or(a.adjusted_close IS NOT NULL) OVER (PARTITION BY t.symbol, t.run_id) AS matched_any
    FROM kept t LEFT JOIN adjusted a USING (symbol, date, run_id)
    WHERE t.what_to_show = 'TRADES'
), ingested AS (
    SELECT row_id, symbol, date, open, high, low, close, adj_close, volume,
        CASE WHEN close <> 0 AND isfinite(adj_close / close) THEN adj_close / close ELSE 1.0 END AS adjustment_factor,
        CASE WHEN matched_any THEN 'ibkr_adjusted_last_factor' ELSE 'none' END AS adjustment_method,
        'TRADES' AS what_to_show, exchange, currency, 'ibkr' AS source, pulled_at_utc,
        run_id, file_name, row_no
    FROM trade_rows
)
