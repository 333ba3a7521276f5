WITH earlier AS (
    SELECT *, if(title IS NULL, NULL, min(developer) OVER (PARTITION BY title)) AS shown
    FROM $silver_build
), later AS (
    WITH raw AS (
        SELECT *, file_id AS origin FROM game_listings
        WHERE file_id IN (
            SELECT file_id FROM source_files WHERE license IS NOT NULL AND checksum_sha256 IS NOT NULL
        )
    )
    SELECT *, if(title IS NULL, NULL, min(developer) OVER (PARTITION BY title)) AS shown
    FROM $best_records
)
SELECT
    e.title,
    e.platform_code,
    CASE
        WHEN l.file_id IS NULL THEN 'deleted'
        WHEN l.file_id <> e.file_id THEN 'replaced'
        ELSE 'developer_changed'
    END AS action,
    e.file_id AS old_file_id, l.file_id AS new_file_id,
    e.total_sales AS old_sales, l.total_sales AS new_sales,
    e.shown AS old_developer, l.shown AS new_developer
FROM earlier e
LEFT JOIN later l
    ON e.title IS NOT DISTINCT FROM l.title AND e.platform_code IS NOT DISTINCT FROM l.platform_code
WHERE l.file_id IS DISTINCT FROM e.file_id OR l.shown IS DISTINCT FROM e.shown
