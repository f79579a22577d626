-- Keys with both a gap version and a bar version.
SELECT symbol, date,
    CAST(count(*) FILTER (WHERE coalesce(is_missing_bar, false)) AS BIGINT) AS gap_versions,
    CAST(count(*) FILTER (WHERE NOT coalesce(is_missing_bar, false)) AS BIGINT) AS bar_versions,
    max(pulled_at_utc) FILTER (WHERE NOT coalesce(is_missing_bar, false)) AS latest_bar_pull,
    coalesce(bool_or(coalesce(is_missing_bar, false) AND pulled_at_utc IS NULL), false) AS gap_wins_if_nulls_win
FROM panel_bars GROUP BY symbol, date
HAVING count(*) FILTER (WHERE coalesce(is_missing_bar, false)) > 0
   AND count(*) FILTER (WHERE NOT coalesce(is_missing_bar, false)) > 0
