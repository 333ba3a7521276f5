WITH summed AS (
    SELECT *, list_sum([na_sales, jp_sales, pal_sales, other_sales]::DECIMAL(24, 10)[]) AS regions
    FROM $silver
)
SELECT
    title,
    platform_code,
    total_sales,
    regions::DOUBLE AS regional_sum,
    (sold - regions)::DOUBLE AS gap,
    CASE
        WHEN sold IS NULL THEN 'no_total' WHEN sold > regions THEN 'total_higher' ELSE 'total_lower'
    END AS problem
FROM summed
WHERE regions IS NOT NULL AND (sold IS NULL OR abs(sold - regions) > 0.025)
