WITH raw AS (
    SELECT * EXCLUDE (file_id), 0 AS origin FROM game_listings
    UNION ALL BY NAME
    SELECT * EXCLUDE (update_id, changed_at, received_at) FROM listing_updates
)
SELECT * EXCLUDE (origin) FROM $best_records
