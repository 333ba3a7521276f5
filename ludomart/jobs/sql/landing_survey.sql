WITH contents AS (
    SELECT
        file_id,
        max(line) FILTER (is_header) AS header,
        max(fields) FILTER (is_header AND is_sound) AS names,
        count(*) FILTER (NOT is_header) AS found,
        count(*) FILTER (NOT is_header AND NOT (is_sound AND len(fields) = 14)) AS malformed
    FROM $csv_lines
    GROUP BY file_id
), landed AS (
    SELECT *, $declared_columns AS declared FROM $checksum_verify LEFT JOIN contents USING (file_id)
)
SELECT
    header,
    names IS NOT DISTINCT FROM declared AS is_declared,
    coalesce(array_to_string(
        [name FOR name IN declared IF NOT coalesce(list_contains(names, name), false)], ','
    ), '') AS missing_columns,
    count(*) AS files,
    min(file_id) AS first_file_id,
    sum(size_bytes)::BIGINT AS size_bytes,
    coalesce(sum(found), 0)::BIGINT AS records,
    coalesce(sum(malformed), 0)::BIGINT AS malformed_records,
    count(*) FILTER (status = 'mismatch') AS mismatched_files,
    count(*) FILTER (status IN ('unlisted', 'no_checksum')) AS unverified_files
FROM landed
GROUP BY ALL
