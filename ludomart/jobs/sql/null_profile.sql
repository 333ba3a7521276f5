WITH counts AS (
    SELECT count(*) AS total, 0::BIGINT AS ingested_at, count(*) - count(COLUMNS(*))
    FROM $silver_build
)
SELECT
    column_name,
    null_count,
    (2000 * null_count + total) // nullif(2 * total, 0) / 10 AS null_pct
FROM (UNPIVOT counts ON COLUMNS(* EXCLUDE (total)) INTO NAME column_name VALUE null_count)
ORDER BY null_pct DESC, column_name
