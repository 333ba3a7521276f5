SELECT
    period,
    count(*) AS publishers,
    round(sum(exact_sales), 1)::DOUBLE AS market_sales,
    round(sum(exact_sales) FILTER (place <= 5), 1)::DOUBLE AS top5_sales,
    (2000 * sum(units) FILTER (place <= 5) + sum(units)) // nullif(2 * sum(units), 0) / 10
        AS top5_share_pct
FROM $publisher_periods
GROUP BY period
