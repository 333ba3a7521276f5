WITH ranked AS (
    SELECT
        publisher,
        sold,
        sum(sold) OVER (PARTITION BY publisher ORDER BY sold DESC ROWS UNBOUNDED PRECEDING) - sold
            AS sold_before,
        sum(sold) OVER (PARTITION BY publisher) AS sold_in_all
    FROM $silver
    WHERE publisher IS NOT NULL AND has_sales
)
SELECT
    publisher,
    count(*) AS listings,
    sum(sold)::DOUBLE AS sales,
    max(sold)::DOUBLE AS best_sales,
    median(sold::DOUBLE) AS median_sales,
    count(*) FILTER (5 * sold_before < 4 * sold_in_all) AS listings_for_80pct
FROM ranked
GROUP BY publisher
