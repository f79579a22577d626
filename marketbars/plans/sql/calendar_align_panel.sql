-- Every panel symbol on every observed session of the current panel.
WITH
-- @include _current
, cal AS (SELECT DISTINCT date FROM cur WHERE NOT is_missing_bar),
syms AS (SELECT DISTINCT symbol FROM panel_bars)
SELECT s.symbol, c.date, b.symbol IS NOT NULL AS has_bar, b.adj_close
FROM syms s CROSS JOIN cal c
LEFT JOIN (SELECT * FROM cur WHERE NOT is_missing_bar) b ON b.symbol = s.symbol AND b.date = c.date
