WITH credits AS (
    SELECT
        title,
        developer,
        min(developer) OVER (PARTITION BY title) AS chosen,
        count(*) OVER (PARTITION BY title, developer) AS mentions
    FROM $silver
    WHERE title IS NOT NULL AND developer IS NOT NULL
)
SELECT
    title,
    count(DISTINCT developer) AS developers,
    min(developer) AS chosen_developer,
    first(developer ORDER BY mentions DESC, developer) AS commonest_developer,
    count(*) FILTER (developer <> chosen) AS overridden_rows
FROM credits
GROUP BY title
HAVING developers > 1
