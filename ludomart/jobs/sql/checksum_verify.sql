SELECT
    e.file_id,
    strlen(content) AS size_bytes,
    sha256(content) AS actual_sha256,
    checksum_sha256 AS recorded_sha256,
    CASE
        WHEN s.file_id IS NULL THEN 'unlisted'
        WHEN checksum_sha256 IS NULL THEN 'no_checksum'
        WHEN lower(checksum_sha256) = actual_sha256 THEN 'match'
        ELSE 'mismatch'
    END AS status
FROM export_files e
LEFT JOIN source_files s ON e.file_id = s.file_id
