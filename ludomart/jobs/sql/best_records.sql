-- Silver rows from `raw`, whose `origin` column breaks the last tie.
WITH best AS (
    SELECT * EXCLUDE (raw_values)
    FROM $cleaned
    QUALIFY row_number() OVER (
        PARTITION BY title, platform_code
        ORDER BY total_sales IS NULL, critic_score IS NULL, total_sales DESC, critic_score DESC,
            last_update DESC, img, genre, publisher, developer, na_sales, jp_sales, pal_sales,
            other_sales, release_date, origin
    ) = 1
)
SELECT
    best.*,
    coalesce(platform, platform_code) AS platform,
    coalesce(platform_family, 'Outro') AS platform_family,
    coalesce(publisher_group, publisher) AS publisher_group,
    year(release_date)::INT AS release_year,
    total_sales IS NOT NULL AS has_sales,
    critic_score IS NOT NULL AS has_score,
    coalesce(strftime(release_date, '%d-%m') IN ('01-01', '31-12'), false) AS is_approx_date,
    genre = 'Misc' AS is_generic_genre,
    ends_with(img, 'default.jpg') AS is_placeholder_img
FROM best
LEFT JOIN platform_map USING (platform_code)
LEFT JOIN publisher_aliases USING (publisher)
