SELECT
    period,
    publisher,
    round(exact_sales, 1)::DOUBLE AS sales,
    (2000 * units + market_units) // nullif(2 * market_units, 0) / 10 AS share_pct
FROM $publisher_periods
WHERE place <= 5
ORDER BY period, place
