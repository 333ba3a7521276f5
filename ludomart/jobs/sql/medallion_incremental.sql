WITH game_listings AS (
    FROM $csv_records WHERE file_id IN (SELECT loaded_as FROM $incremental_ingest)
)
FROM $gold_build
