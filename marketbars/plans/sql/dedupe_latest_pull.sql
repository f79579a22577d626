-- Current version of each stored key, version count and filled-gap flag.
WITH x AS (
    SELECT *, count(*) OVER k AS versions,
        bool_or(coalesce(is_missing_bar, false)) OVER k AS any_gap,
        row_number() OVER (PARTITION BY symbol, date
            ORDER BY pulled_at_utc IS NULL, pulled_at_utc DESC, file_name DESC, row_no DESC, panel_row_id DESC) AS rn
    FROM panel_bars WINDOW k AS (PARTITION BY symbol, date)
)
SELECT symbol, date, panel_row_id, CAST(versions AS BIGINT) AS versions,
    NOT coalesce(is_missing_bar, false) AND any_gap AS filled_gap
FROM x WHERE rn = 1
