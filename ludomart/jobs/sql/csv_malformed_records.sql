SELECT
    file_id,
    line_no,
    CASE
        WHEN NOT is_sound THEN 'bad_quotes' WHEN len(fields) < 14 THEN 'too_few' ELSE 'too_many'
    END AS problem,
    CASE WHEN is_sound THEN len(fields)::INT END AS field_count,
    line
FROM $csv_lines
WHERE NOT is_header AND NOT (is_sound AND len(fields) = 14)
