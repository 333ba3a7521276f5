WITH totals AS (
    SELECT platform, year_id AS year, count(*) AS listings, sum(sold) AS sold
    FROM $flat
    WHERE sold IS NOT NULL AND platform IS NOT NULL AND in_coverage
    GROUP BY platform, year_id
), spans AS (
    SELECT platform, unnest(generate_series(min(year), max(year)))::INT AS year
    FROM totals
    GROUP BY platform
), years AS (
    SELECT platform, year, coalesce(listings, 0) AS listings, coalesce(sold, 0) AS sold
    FROM spans LEFT JOIN totals USING (platform, year)
)
SELECT
    platform,
    year,
    listings,
    sold::DOUBLE AS sales,
    (sum(sold) OVER life)::DOUBLE AS cumulative_sales,
    100 * sales / nullif(sum(sold) OVER (PARTITION BY year), 0) AS share_pct,
    100 * (sold - lag(sold) OVER life) / nullif(lag(sold) OVER life, 0) AS growth_pct,
    row_number() OVER (PARTITION BY platform ORDER BY sold DESC, year) = 1 AS is_peak
FROM years
WINDOW life AS (PARTITION BY platform ORDER BY year)
