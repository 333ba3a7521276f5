-- The number of rows in each of the nine tables and the view.
WITH gold AS $table_census
FROM gold
UNION ALL SELECT 'bronze_sales', count(*) FROM game_listings
UNION ALL SELECT 'platform_lookup', count(*) FROM platform_map
UNION ALL SELECT unnest(['silver_sales', 'sales_flat']), row_count
FROM gold WHERE table_name = 'fact_sales'
