WITH releases AS (
    SELECT
        platform,
        sold,
        release_date - first_value(release_date) OVER by_date AS delay,
        first_value(sold) OVER by_date AS launch_sold
    FROM $silver
    WHERE title IS NOT NULL AND platform IS NOT NULL AND release_date IS NOT NULL
        AND NOT is_approx_date
    WINDOW by_date AS (PARTITION BY title ORDER BY release_date, sold DESC)
)
SELECT
    platform,
    count(*) AS releases,
    count(*) FILTER (delay > 0) AS ports,
    avg(delay) FILTER (delay > 0) AS avg_delay_days,
    sum(sold) FILTER (delay > 0 AND launch_sold IS NOT NULL)
        / nullif(sum(launch_sold) FILTER (delay > 0 AND sold IS NOT NULL), 0) AS sales_vs_launch
FROM releases
GROUP BY platform
