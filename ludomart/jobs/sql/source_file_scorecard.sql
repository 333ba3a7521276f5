WITH delivered AS (
    WITH raw AS (FROM game_listings)
    SELECT file_id, count(*) AS raw_rows, count(*) FILTER (has_rejects) AS rows_with_rejects
    FROM $cleaned_cells
    GROUP BY file_id
), survived AS (
    SELECT file_id, count(*) AS listings, sum(sold) AS sales FROM $silver GROUP BY file_id
)
SELECT
    file_id,
    collected_at IS NOT NULL AS is_listed,
    source_name,
    raw_rows,
    rows_with_rejects,
    coalesce(listings, 0) AS surviving_rows,
    coalesce(sales, 0)::DOUBLE AS surviving_sales
FROM delivered
LEFT JOIN survived USING (file_id)
LEFT JOIN source_files USING (file_id)
