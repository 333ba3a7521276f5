WITH contents AS (
    SELECT
        file_id,
        bool_or(is_header AND fields IS NOT DISTINCT FROM $declared_columns) AS header_is_right,
        count(*) FILTER (NOT is_header) AS found,
        count(*) FILTER (NOT is_header AND is_sound AND len(fields) = 14) AS well_formed
    FROM $csv_lines
    GROUP BY file_id
)
SELECT
    file_id,
    CASE
        WHEN c.status <> 'match' THEN c.status WHEN header_is_right THEN 'loaded' ELSE 'bad_header'
    END AS status,
    coalesce(found, 0) AS records,
    CASE WHEN c.status = 'match' AND header_is_right THEN well_formed ELSE 0 END AS loaded_rows,
    records - loaded_rows AS quarantined_rows
FROM $checksum_verify c
LEFT JOIN contents USING (file_id)
