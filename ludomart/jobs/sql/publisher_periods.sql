-- Each publisher's exact sales and place in the 2000s and 2010s. `units` are whole numbers.
SELECT
    decade || 's' AS period,
    publisher,
    publisher_group,
    sum(sold) AS exact_sales,
    sum((sold * 10000000000)::HUGEINT) AS units,
    sum(units) OVER (PARTITION BY decade) AS market_units,
    row_number() OVER (PARTITION BY decade ORDER BY exact_sales DESC, publisher) AS place
FROM $flat
WHERE year_id BETWEEN 2000 AND 2019 AND sold IS NOT NULL AND publisher IS NOT NULL
GROUP BY decade, publisher, publisher_group
