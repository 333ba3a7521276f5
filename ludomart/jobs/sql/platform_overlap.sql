WITH releases AS (
    SELECT
        title,
        platform,
        min(release_date) FILTER (NOT is_approx_date) AS day,
        count(*) OVER (PARTITION BY platform) AS catalogue
    FROM $silver
    WHERE title IS NOT NULL AND platform IS NOT NULL
    GROUP BY title, platform
)
SELECT
    a.platform AS platform_a,
    b.platform AS platform_b,
    count(*) AS shared_titles,
    shared_titles / (max(a.catalogue + b.catalogue) - shared_titles) AS jaccard,
    count(*) FILTER (a.day < b.day) AS a_first,
    count(*) FILTER (a.day > b.day) AS b_first,
    count(*) FILTER (a.day = b.day) AS same_day
FROM releases a
JOIN releases b ON a.title = b.title AND a.platform < b.platform
GROUP BY a.platform, b.platform
