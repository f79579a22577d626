-- Indicators from stored bars dated on or before 2024-06-28.
WITH RECURSIVE panel_bars AS (SELECT * FROM main.panel_bars WHERE date <= DATE '2024-06-28'),
-- @include _current
,
-- @include _features
SELECT symbol, date, sma200, ema20, rsi14, atr14, indicator_ready FROM feat
