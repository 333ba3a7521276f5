SELECT
    period,
    (row_number() OVER (PARTITION BY period ORDER BY share_pct, publisher))::INT AS position,
    publisher,
    sales,
    share_pct,
    printf('%.1f%% (%d mi)', share_pct, round_even(sales, 0)::BIGINT) AS label
FROM $publisher_market_share
