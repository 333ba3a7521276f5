SELECT
    year_id,
    in_coverage,
    count(*) AS listings,
    count(DISTINCT title) AS titles,
    count(total_sales) AS with_sales,
    count(critic_score) AS with_score,
    count(*) FILTER (is_approx_date) AS approx_dates,
    count(*) FILTER (is_placeholder_img) AS placeholder_imgs,
    100 * with_sales / count(*) AS sales_coverage_pct
FROM $flat
GROUP BY year_id, in_coverage
