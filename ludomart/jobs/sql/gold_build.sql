WITH listings AS (
    SELECT * EXCLUDE (file_id, source_file, source_name, source_url, license, collection_method,
        source_format)
    FROM $silver_build
)
FROM $flattened
