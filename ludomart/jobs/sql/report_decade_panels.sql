SELECT
    (dense_rank() OVER (ORDER BY decade))::INT AS panel,
    (row_number() OVER (PARTITION BY decade ORDER BY sales, platform))::INT AS position,
    decade,
    platform,
    sales
FROM $top_platforms_by_decade
WHERE decade <> '2020'
