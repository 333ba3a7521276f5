WITH raw AS (SELECT DISTINCT * FROM listing_updates)
SELECT
    to_timestamp(floor(epoch(changed_at) / 3600) * 3600) AS window_start,
    count(*) AS updates,
    count(total_sales) AS with_sales,
    count(critic_score) AS with_score,
    count(*) FILTER (has_rejects) AS with_rejects,
    count(*) - count(platform) AS unmapped,
    count(*) FILTER (epoch_us(received_at) - epoch_us(changed_at) > 3600e6) AS late
FROM $cleaned_cells
LEFT JOIN platform_map USING (platform_code)
GROUP BY window_start
