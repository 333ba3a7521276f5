WITH listings AS (
    SELECT
        title,
        platform_code,
        count(*) AS copies,
        count(DISTINCT file_id) AS files,
        count(DISTINCT (img, genre, publisher, developer, critic_score, total_sales, na_sales,
            jp_sales, pal_sales, other_sales, release_date, last_update)) AS versions,
        concat_ws(
            ',',
            if(count(DISTINCT [img]) > 1, 'img', NULL),
            if(count(DISTINCT [genre]) > 1, 'genre', NULL),
            if(count(DISTINCT [publisher]) > 1, 'publisher', NULL),
            if(count(DISTINCT [developer]) > 1, 'developer', NULL),
            if(count(DISTINCT [critic_score]) > 1, 'critic_score', NULL),
            if(count(DISTINCT [total_sales]) > 1, 'total_sales', NULL),
            if(count(DISTINCT [na_sales]) > 1, 'na_sales', NULL),
            if(count(DISTINCT [jp_sales]) > 1, 'jp_sales', NULL),
            if(count(DISTINCT [pal_sales]) > 1, 'pal_sales', NULL),
            if(count(DISTINCT [other_sales]) > 1, 'other_sales', NULL),
            if(count(DISTINCT [release_date]) > 1, 'release_date', NULL),
            if(count(DISTINCT [last_update]) > 1, 'last_update', NULL)
        ) AS conflicting_columns,
        max(total_sales) AS max_sales
    FROM $conform_listings
    GROUP BY title, platform_code
    HAVING copies > 1
)
SELECT l.*, s.total_sales AS kept_sales
FROM listings l
JOIN $silver s
    ON l.title IS NOT DISTINCT FROM s.title AND l.platform_code IS NOT DISTINCT FROM s.platform_code
