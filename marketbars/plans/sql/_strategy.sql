-- Candidates, next-open fills, first exits, costs and the trade log over the signals.
cand AS (
    SELECT * FROM (
        SELECT symbol, date, roc63,
            CAST(row_number() OVER (PARTITION BY date ORDER BY roc63 DESC NULLS LAST, symbol ASC) AS INTEGER) AS rank
        FROM sig WHERE is_entry
    ) WHERE rank <= 10
), realrows AS (
    SELECT symbol, date, open, adj_close, ema20,
        CASE WHEN close <> 0 AND isfinite(adj_close / close) THEN adj_close / close ELSE 1.0 END AS ratio,
        row_number() OVER (PARTITION BY symbol ORDER BY date) AS sn
    FROM feat WHERE NOT coalesce(is_missing_bar, false)
), fill_dates AS (
    SELECT c.symbol, c.date AS signal_date,
        (SELECT min(r.date) FROM realrows r WHERE r.symbol = c.symbol AND r.date > c.date) AS fill_date
    FROM cand c
), fills AS (
    SELECT f.symbol, f.signal_date, f.fill_date, r.open * r.ratio AS fill_price, r.sn AS fill_sn
    FROM fill_dates f LEFT JOIN realrows r ON r.symbol = f.symbol AND r.date = f.fill_date
), hits AS (
    SELECT f.symbol, f.signal_date, r.sn, r.date, r.sn - f.fill_sn + 1 AS s,
        CASE WHEN r.adj_close <= f.fill_price * (1 - 0.07) THEN 1
             WHEN r.adj_close < r.ema20 THEN 3
             WHEN r.sn - f.fill_sn + 1 = 20 THEN 4 END AS code
    FROM fills f JOIN realrows r ON r.symbol = f.symbol AND r.sn BETWEEN f.fill_sn AND f.fill_sn + 19
    WHERE f.fill_price IS NOT NULL
), first_hit AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY symbol, signal_date ORDER BY s, code) AS rn FROM hits WHERE code IS NOT NULL
    ) WHERE rn = 1
), exits AS (
    SELECT f.symbol, f.signal_date, CASE WHEN nx.date IS NOT NULL THEN h.date END AS exit_signal_date,
        CASE WHEN nx.date IS NOT NULL THEN
            CASE h.code WHEN 1 THEN 'stop' WHEN 2 THEN 'target' WHEN 3 THEN 'ema' WHEN 4 THEN 'time' END
        END AS exit_reason,
        nx.date AS exit_date, nx.open * nx.ratio AS exit_price,
        CASE WHEN nx.date IS NOT NULL THEN CAST(h.s AS INTEGER) END AS sessions_held
    FROM fills f
    LEFT JOIN first_hit h USING (symbol, signal_date)
    LEFT JOIN realrows nx ON nx.symbol = f.symbol AND nx.sn = h.sn + 1
    WHERE f.fill_price IS NOT NULL
), costs AS (
    SELECT e.symbol, e.signal_date, f.fill_price * (1 + 2 / 10000.0) AS buy_price, e.exit_price * (1 - 2 / 10000.0) AS sell_price,
        e.exit_price / f.fill_price - 1 AS gross_return,
        (e.exit_price * (1 - 2 / 10000.0)) / (f.fill_price * (1 + 2 / 10000.0)) - 1 - 2 * 0.0 / 10000.0 AS net_return
    FROM exits e JOIN fills f USING (symbol, signal_date)
    WHERE e.exit_price IS NOT NULL
), trades AS (
    SELECT c.symbol, c.date AS signal_date, f.fill_date AS entry_date, f.fill_price AS entry_price,
        e.exit_date, e.exit_price, e.exit_reason, e.sessions_held, k.net_return,
        CASE WHEN f.fill_price IS NULL THEN 'unfilled' WHEN e.exit_price IS NULL THEN 'open' ELSE 'closed' END AS status
    FROM cand c
    LEFT JOIN fills f ON f.symbol = c.symbol AND f.signal_date = c.date
    LEFT JOIN exits e ON e.symbol = c.symbol AND e.signal_date = c.date
    LEFT JOIN costs k ON k.symbol = c.symbol AND k.signal_date = c.date
), bench AS (
    SELECT date, row_number() OVER (ORDER BY date) AS bn FROM regime
), held AS (
    SELECT t.*, b.date, b.bn FROM trades t JOIN bench b
        ON t.entry_date <= b.date AND (t.exit_date IS NULL OR b.date < t.exit_date)
    WHERE t.status IN ('open', 'closed')
), per_date AS (
    SELECT date, count(*) AS positions FROM held GROUP BY date
), holdings AS (
    SELECT h.date, h.symbol, h.signal_date, h.entry_date, 1.0 / greatest(10, p.positions) AS weight, h.status,
        1.0 - p.positions * (1.0 / greatest(10, p.positions)) AS cash_share, h.bn
    FROM held h JOIN per_date p USING (date)
)
