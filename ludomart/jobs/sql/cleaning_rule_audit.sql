WITH raw AS (FROM game_listings)
SELECT column_name, outcome, count(*) AS cells, count(DISTINCT raw_value) AS distinct_values
FROM (SELECT unnest(cells, recursive := true) FROM $cleaned_cells)
GROUP BY column_name, outcome
