WITH versions AS (
    SELECT
        version,
        coalesce(total_sales::DECIMAL(24, 10), 0) AS sold,
        make_timestamp(epoch_us(valid_from))::DATE AS opened,
        make_timestamp(epoch_us(valid_to))::DATE AS closed
    FROM $listing_history
), days AS (
    SELECT
        opened AS day,
        count(*) FILTER (version = 1) AS new_listings,
        count(*) FILTER (version > 1) AS restatements
    FROM versions
    GROUP BY opened
)
SELECT
    days.*,
    (sum(sold) - lag(sum(sold), 1, 0) OVER (ORDER BY day))::DOUBLE AS sales_change,
    count(*) AS listings,
    sum(sold)::DOUBLE AS reported_sales
FROM days
JOIN versions ON opened <= day AND (closed IS NULL OR closed > day)
GROUP BY day, new_listings, restatements
