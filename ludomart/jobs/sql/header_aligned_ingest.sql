WITH headers AS (
    SELECT file_id, [lower(trim(name, ' ')) FOR name IN fields] AS h FROM $csv_lines WHERE is_header
), records AS (
    SELECT
        file_id,
        fields[list_position(h, 'img')] AS img,
        fields[coalesce(list_position(h, 'title'), list_position(h, 'name'),
            list_position(h, 'game'))] AS title,
        fields[coalesce(list_position(h, 'console'), list_position(h, 'platform'))] AS console,
        fields[list_position(h, 'genre')] AS genre,
        fields[list_position(h, 'publisher')] AS publisher,
        fields[list_position(h, 'developer')] AS developer,
        fields[list_position(h, 'critic_score')] AS critic_score,
        fields[coalesce(list_position(h, 'total_sales'), list_position(h, 'global_sales'))]
            AS total_sales,
        fields[list_position(h, 'na_sales')] AS na_sales,
        fields[list_position(h, 'jp_sales')] AS jp_sales,
        fields[coalesce(list_position(h, 'pal_sales'), list_position(h, 'eu_sales'))] AS pal_sales,
        fields[list_position(h, 'other_sales')] AS other_sales,
        fields[list_position(h, 'release_date')] AS release_date,
        fields[list_position(h, 'last_update')] AS last_update
    FROM $csv_lines JOIN headers USING (file_id)
    WHERE NOT is_header
        AND list_has_any(h, ['title', 'name', 'game']) AND list_has_any(h, ['console', 'platform'])
)
SELECT * EXCLUDE (collected_at) FROM records LEFT JOIN source_files USING (file_id)
