WITH game_listings AS $csv_records, outputs AS (
    FROM $warehouse_census
    UNION ALL SELECT 'top_platforms_by_decade', count(*) FROM $top_platforms_by_decade
    UNION ALL SELECT 'regional_sales_by_decade', count(*) FROM $regional_sales_by_decade
    UNION ALL SELECT 'top_genre_publisher', count(*) FROM $top_genre_publisher
    UNION ALL SELECT 'publisher_market_share', count(*) FROM $publisher_market_share
    UNION ALL SELECT 'sales_by_score_band', count(*) FROM $sales_by_score_band
    UNION ALL SELECT 'top_acclaimed_titles', count(*) FROM $top_acclaimed_titles
)
SELECT
    table_name AS output_name,
    CASE
        WHEN table_name = 'bronze_sales' THEN 'bronze'
        WHEN table_name IN ('platform_lookup', 'silver_sales') THEN 'silver'
        WHEN table_name IN ('fact_sales', 'sales_flat') OR table_name LIKE 'dim%' THEN 'gold'
        ELSE 'answer'
    END AS layer,
    row_count,
    CASE
        WHEN table_name IN ('silver_sales', 'fact_sales', 'sales_flat')
        THEN (SELECT sum(sold)::DOUBLE FROM $silver)
    END AS total_sales
FROM outputs
