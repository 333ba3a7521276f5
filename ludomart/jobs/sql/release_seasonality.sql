SELECT
    left(release_year::TEXT, 3) || '0' AS decade,
    month(release_date)::INT AS month,
    count(*) AS listings,
    sum(sold)::DOUBLE AS sales,
    100 * listings / sum(listings) OVER (PARTITION BY decade) AS listings_share_pct,
    100 * sales / nullif(sum(sales) OVER (PARTITION BY decade), 0) AS sales_share_pct,
    sales_share_pct / listings_share_pct AS sales_index
FROM $silver
WHERE has_sales AND release_date IS NOT NULL AND NOT is_approx_date
GROUP BY decade, month
