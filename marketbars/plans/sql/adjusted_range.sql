-- adjusted_range: adj_high, adj_low per symbol and date over the current panel.
WITH RECURSIVE
-- @include _current
,
-- @include _features
SELECT symbol, date, adj_high, adj_low FROM feat
