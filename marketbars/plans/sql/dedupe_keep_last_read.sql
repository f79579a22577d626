-- Per symbol and date: the ingested row read last and the number of versions.
WITH
-- @include _ingested
, x AS (
    SELECT symbol, date, row_id, count(*) OVER (PARTITION BY symbol, date) AS versions,
        row_number() OVER (PARTITION BY symbol, date ORDER BY file_name DESC, row_no DESC, row_id DESC) AS rn
    FROM ingested
)
SELECT symbol, date, row_id, CAST(versions AS BIGINT) AS versions FROM x WHERE rn = 1
