WITH figures AS (
    SELECT
        decade,
        genre,
        unnest(['NA', 'JP', 'PAL', 'Outro']) AS region,
        unnest([na_sales, jp_sales, pal_sales, other_sales]) AS figure
    FROM $flat
    WHERE sold IS NOT NULL AND decade IS NOT NULL AND genre IS NOT NULL
)
SELECT
    decade,
    genre,
    region,
    sum(figure::DECIMAL(24, 10))::DOUBLE AS sales,
    100 * sales / nullif(sum(sales) OVER (PARTITION BY decade, region), 0) AS share_pct,
    share_pct * sum(sales) OVER (PARTITION BY decade)
        / nullif(100 * sum(sales) OVER (PARTITION BY decade, genre), 0) AS lift
FROM figures
WHERE figure IS NOT NULL
GROUP BY decade, genre, region
