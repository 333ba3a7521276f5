WITH totals AS (SELECT count(*), sum(sold)::DOUBLE FROM $silver)
SELECT 'bronze' AS layer, 'bronze_sales' AS table_name, true AS reused, count(*) AS row_count,
    NULL::DOUBLE AS total_sales
FROM game_listings
UNION ALL SELECT 'silver', 'silver_sales', true, * FROM totals
UNION ALL SELECT 'gold', 'fact_sales', false, * FROM totals
