-- Landed rows dropped by ingestion with the first failed parsing check.
WITH
-- @include _ingested
SELECT row_id, what_to_show,
    CASE WHEN symbol IS NULL OR symbol = '' THEN 'bad_symbol'
         WHEN date IS NULL THEN 'bad_date'
         ELSE 'missing_price' END AS reason
FROM typed
WHERE NOT (symbol IS NOT NULL AND symbol <> '' AND date IS NOT NULL
    AND open IS NOT NULL AND high IS NOT NULL AND low IS NOT NULL AND close IS NOT NULL)
