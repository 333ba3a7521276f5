WITH totals AS (
    SELECT
        left(release_year::TEXT, 3) || '0' AS decade,
        platform,
        count(*) AS listings,
        round(sum(total_sales::DECIMAL(24, 10)), 1)::DOUBLE AS sales
    FROM $stream_silver_upsert
    WHERE has_sales AND release_year IS NOT NULL
    GROUP BY decade, platform
)
SELECT
    decade,
    (row_number() OVER (PARTITION BY decade ORDER BY sales DESC, platform))::INT AS position,
    platform,
    listings,
    sales
FROM totals
QUALIFY position <= 5
