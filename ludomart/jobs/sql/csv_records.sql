SELECT file_id, f[1] AS img, f[2] AS title, f[3] AS console, f[4] AS genre, f[5] AS publisher,
    f[6] AS developer, f[7] AS critic_score, f[8] AS total_sales, f[9] AS na_sales,
    f[10] AS jp_sales, f[11] AS pal_sales, f[12] AS other_sales, f[13] AS release_date,
    f[14] AS last_update
FROM (SELECT file_id, fields AS f FROM $csv_lines WHERE NOT is_header)
