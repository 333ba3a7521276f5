WITH counts AS (
    SELECT
        count(DISTINCT release_year) AS dim_calendar,
        count(DISTINCT [genre]) AS dim_genre,
        count(DISTINCT [platform_code]) AS dim_platform,
        count(DISTINCT publisher) AS dim_publisher,
        count(DISTINCT [title]) AS dim_title,
        count(*) AS fact_sales
    FROM $silver
)
FROM (UNPIVOT counts ON COLUMNS(*) INTO NAME table_name VALUE row_count)
ORDER BY table_name
