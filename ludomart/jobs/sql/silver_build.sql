WITH raw AS (SELECT *, file_id AS origin FROM game_listings)
SELECT * EXCLUDE (origin, collected_at)
FROM $best_records
LEFT JOIN source_files USING (file_id)
