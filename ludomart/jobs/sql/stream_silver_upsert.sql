WITH raw AS (SELECT * EXCLUDE (changed_at, received_at), update_id AS origin FROM listing_updates)
SELECT * EXCLUDE (origin) FROM $best_records
