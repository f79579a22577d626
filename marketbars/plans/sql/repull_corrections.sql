-- Keys whose earliest and latest pulls differ in any bar value.
WITH
-- @include _ingested
, r AS (
    SELECT *,
        count(DISTINCT pulled_at_utc) OVER (PARTITION BY symbol, date) AS pulls,
        row_number() OVER (PARTITION BY symbol, date ORDER BY pulled_at_utc ASC, file_name DESC, row_no DESC, row_id DESC) AS first_rn,
        row_number() OVER (PARTITION BY symbol, date ORDER BY pulled_at_utc DESC, file_name DESC, row_no DESC, row_id DESC) AS last_rn
    FROM ingested
), f AS (SELECT * FROM r WHERE first_rn = 1 AND pulls >= 2),
   l AS (SELECT * FROM r WHERE last_rn = 1 AND pulls >= 2)
SELECT f.symbol, f.date, f.pulled_at_utc AS first_pull, l.pulled_at_utc AS last_pull,
    f.close AS first_close, l.close AS last_close,
    CASE WHEN f.close <> 0 THEN l.close / f.close - 1 END AS close_change
FROM f JOIN l USING (symbol, date)
WHERE f.open IS DISTINCT FROM l.open OR f.high IS DISTINCT FROM l.high OR f.low IS DISTINCT FROM l.low
   OR f.close IS DISTINCT FROM l.close OR f.volume IS DISTINCT FROM l.volume
