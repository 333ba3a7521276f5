SELECT
    decade,
    platform,
    (row_number() OVER ranking)::INT AS position,
    sum(sold)::DOUBLE AS sales,
    100 * sales / nullif(sum(sum(sold)) OVER market, 0) AS share_pct,
    100 * sum(sum(sold)) OVER ranking / nullif(sum(sum(sold)) OVER market, 0) AS cumulative_pct
FROM $flat
WHERE sold IS NOT NULL AND decade IS NOT NULL
GROUP BY decade, platform
WINDOW
    market AS (PARTITION BY decade),
    ranking AS (PARTITION BY decade ORDER BY sum(sold) DESC, platform)
