-- Trend flags on every regime-annotated feature row.
WITH RECURSIVE
-- @include _current
,
-- @include _features
,
-- @include _signals
SELECT symbol, date, regime_on, trend_known, trend_eligible FROM sig0
