WITH names AS (
    SELECT file_id, generate_subscripts(fields, 1)::INT AS position, unnest(fields) AS column_name
    FROM $csv_lines
    WHERE is_header
)
SELECT
    *,
    $declared_columns[position] AS expected_name,
    coalesce(column_name = $declared_columns[position], false) AS matches
FROM names
