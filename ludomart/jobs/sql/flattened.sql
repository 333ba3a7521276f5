-- The flat view of the silver rows in `listings`, which the enclosing statement defines.
SELECT
    * EXCLUDE (img, release_date, last_update, release_year, is_generic_genre) REPLACE (
        CASE WHEN title IS NOT NULL THEN min(developer) OVER (PARTITION BY title) END AS developer,
        CASE WHEN platform_code IS NOT NULL THEN platform_family END AS platform_family
    ),
    release_year AS year_id,
    left(release_year::TEXT, 3) || '0' AS decade,
    release_year BETWEEN 1980 AND 2024 AS in_coverage
FROM listings
