-- The full feature layer over the current panel.
WITH RECURSIVE
-- @include _current
,
-- @include _features
SELECT * EXCLUDE (tr) FROM feat
