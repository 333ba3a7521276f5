WITH staged AS (
    SELECT 'built' AS stage, * FROM $silver_build
    UNION ALL BY NAME
    SELECT 'merged' AS stage, * FROM $silver_upsert
), counts AS (
    SELECT
        stage,
        sum(total_sales::DECIMAL(24, 10))::DOUBLE AS sales,
        (SELECT count(*) FROM game_listings) AS bronze_sales,
        (SELECT count(*) FROM platform_map) AS platform_lookup,
        count(has_sales) AS silver_sales,
        count(DISTINCT [title]) FILTER (has_sales IS NOT NULL) AS dim_title,
        count(DISTINCT [platform_code]) FILTER (has_sales IS NOT NULL) AS dim_platform,
        count(DISTINCT [genre]) FILTER (has_sales IS NOT NULL) AS dim_genre,
        count(DISTINCT publisher) AS dim_publisher,
        count(DISTINCT release_year) AS dim_calendar,
        count(has_sales) AS fact_sales,
        count(has_sales) AS sales_flat
    FROM (SELECT unnest(['built', 'merged']) AS stage) LEFT JOIN staged USING (stage)
    GROUP BY stage
)
SELECT
    stage,
    table_name,
    CASE
        WHEN table_name = 'bronze_sales' THEN 'bronze'
        WHEN table_name IN ('platform_lookup', 'silver_sales') THEN 'silver'
        ELSE 'gold'
    END AS layer,
    row_count,
    CASE WHEN table_name IN ('silver_sales', 'fact_sales', 'sales_flat') THEN sales END AS total_sales
FROM (UNPIVOT counts ON COLUMNS(* EXCLUDE (stage, sales)) INTO NAME table_name VALUE row_count)
