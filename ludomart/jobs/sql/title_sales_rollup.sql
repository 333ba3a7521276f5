WITH listings AS (FROM $silver WHERE title IS NOT NULL), best AS (
    SELECT title, platform AS best_platform
    FROM listings
    WHERE platform IS NOT NULL AND has_sales
    GROUP BY title, platform
    QUALIFY row_number() OVER (PARTITION BY title ORDER BY sum(sold) DESC, platform) = 1
)
SELECT
    title,
    count(*) AS listings,
    count(DISTINCT platform) AS platforms,
    min(release_date) AS first_release,
    max(release_date) AS last_release,
    sum(sold)::DOUBLE AS sales,
    avg(critic_score) AS avg_score,
    best_platform
FROM listings
LEFT JOIN best USING (title)
GROUP BY title, best_platform
