WITH totals AS (
    SELECT
        publisher_group,
        sum(exact_sales) FILTER (period = '2000s') AS earlier,
        sum(exact_sales) FILTER (period = '2010s') AS later
    FROM $publisher_periods
    GROUP BY publisher_group
)
SELECT
    publisher_group,
    coalesce(earlier, 0)::DOUBLE AS sales_2000s,
    coalesce(later, 0)::DOUBLE AS sales_2010s,
    100 * sales_2000s / nullif(sum(earlier) OVER (), 0) AS share_2000s,
    100 * sales_2010s / nullif(sum(later) OVER (), 0) AS share_2010s,
    share_2010s - share_2000s AS change_points,
    CASE WHEN earlier IS NOT NULL THEN rank() OVER (ORDER BY earlier DESC) END AS rank_2000s,
    CASE WHEN later IS NOT NULL THEN rank() OVER (ORDER BY later DESC) END AS rank_2010s
FROM totals
