SELECT
    publisher,
    (row_number() OVER (PARTITION BY publisher ORDER BY sum(sold) DESC, title))::INT AS position,
    title,
    count(*) AS listings,
    sum(sold)::DOUBLE AS sales,
    100 * sales / nullif(sum(sum(sold)) OVER (PARTITION BY publisher), 0) AS share_pct
FROM $silver
WHERE publisher IS NOT NULL AND title IS NOT NULL AND has_sales
GROUP BY publisher, title
QUALIFY position <= 5
