-- Typed trade bars with adjusted close, factor, method and provenance.
WITH
-- @include _ingested
SELECT row_id, symbol, date, open, high, low, close, adj_close, volume, adjustment_factor, adjustment_method,
    what_to_show, exchange, currency, source, pulled_at_utc
FROM ingested
