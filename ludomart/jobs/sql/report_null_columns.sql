SELECT
    (row_number() OVER (ORDER BY null_pct, column_name))::INT AS position,
    column_name,
    null_pct,
    printf('%.1f%%', null_pct) AS label
FROM (FROM $null_profile ORDER BY null_pct DESC, column_name LIMIT 15)
