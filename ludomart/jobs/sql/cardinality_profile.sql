SELECT
    count(*) AS total_rows,
    count(DISTINCT COLUMNS('^(title|console|genre|publisher)')) AS 'distinct_\1s'
FROM game_listings
