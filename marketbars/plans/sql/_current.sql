-- Current version of each stored key: latest pull (null loses), then last read.
cur AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (
            PARTITION BY symbol, date
            ORDER BY pulled_at_utc IS NULL, pulled_at_utc DESC, file_name DESC, row_no DESC, panel_row_id DESC
        ) AS rn
        FROM panel_bars
    ) WHERE rn = 1
)
