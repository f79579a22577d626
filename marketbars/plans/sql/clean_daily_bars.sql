-- The cleaned, calendar-aligned layer.
WITH
-- @include _ingested
,
-- @include _cleaning
SELECT * FROM cleaned
