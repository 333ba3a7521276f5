WITH segments AS (
    SELECT
        decade,
        unnest([1, 2, 3, 4]) AS position,
        unnest(['NA', 'JP', 'PAL', 'Outro']) AS region,
        unnest([coalesce(s, 0) FOR s IN [na_sales, jp_sales, pal_sales, other_sales]]) AS sales
    FROM $regional_sales_by_decade
)
SELECT *, round(sum(sales) OVER (PARTITION BY decade ORDER BY position) - sales, 1) AS base
FROM segments
