WITH files AS (
    SELECT
        file_id,
        coalesce(epoch(collected_at) < epoch(TIMESTAMP '2025-04-15'), false) AS is_early,
        first(file_id) OVER (PARTITION BY content ORDER BY is_early DESC, file_id) AS loaded_as
    FROM export_files
    LEFT JOIN source_files USING (file_id)
), offers AS (
    SELECT 1 AS load_no, * FROM files WHERE is_early
    UNION ALL
    SELECT 2, * FROM files
), sizes AS (
    SELECT file_id, count(*) AS records FROM $csv_records GROUP BY file_id
)
SELECT
    load_no,
    file_id,
    CASE
        WHEN loaded_as <> file_id THEN 'duplicate'
        WHEN is_early AND load_no = 2 THEN 'already_loaded'
        ELSE 'loaded'
    END AS action,
    loaded_as,
    CASE WHEN action = 'loaded' THEN coalesce(records, 0) ELSE 0 END AS rows_added
FROM offers
LEFT JOIN sizes USING (file_id)
