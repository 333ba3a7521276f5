SELECT
    (SELECT count(*) FROM game_listings) AS bronze_rows,
    count(*) AS silver_rows,
    (SELECT count(*) FROM game_listings) - count(*) AS duplicates_removed,
    count(total_sales) AS with_sales,
    count(critic_score) AS with_score,
    count(*) FILTER (is_approx_date) AS approx_dates,
    count(*) - count(publisher) AS null_publishers
FROM $silver
