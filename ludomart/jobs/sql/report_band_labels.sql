SELECT
    (row_number() OVER (ORDER BY score_band))::INT AS position,
    score_band,
    avg_sales,
    'n=' || games AS label
FROM $sales_by_score_band
