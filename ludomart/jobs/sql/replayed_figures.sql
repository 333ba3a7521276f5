-- Figures of the star from the raw listings and the updates in `received`, defined outside.
WITH raw AS (
    SELECT * EXCLUDE (file_id), 0 AS origin FROM game_listings
    UNION ALL BY NAME
    SELECT * EXCLUDE (update_id, changed_at, received_at) FROM received
), listings AS $best_records
SELECT
    decade,
    platform,
    count(*) AS listings,
    count(DISTINCT publisher_group) AS publishers,
    sum(total_sales::DECIMAL(24, 10))::DOUBLE AS sales
FROM $flattened
GROUP BY decade, platform
