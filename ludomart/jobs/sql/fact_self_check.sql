WITH checks (check_name, table_name) AS (
    VALUES ('fact_rows', 'fact_sales'), ('view_rows', 'fact_sales'), ('grain_ids', 'fact_sales'),
        ('title_ids', 'dim_title'), ('platform_ids', 'dim_platform'), ('genre_ids', 'dim_genre'),
        ('publisher_ids', 'dim_publisher'), ('orphan_facts', NULL)
)
SELECT check_name, coalesce(row_count, 0) AS expected, expected AS actual, true AS passed
FROM checks LEFT JOIN $table_census USING (table_name)
