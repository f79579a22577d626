-- One row per benchmark date with the regime state.
WITH RECURSIVE
-- @include _current
,
-- @include _features
,
-- @include _signals
SELECT date, benchmark_adj_close, benchmark_sma200, regime_known, regime_on FROM regime
