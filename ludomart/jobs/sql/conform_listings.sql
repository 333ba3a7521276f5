WITH raw AS (FROM game_listings)
SELECT * EXCLUDE (raw_values) FROM $cleaned
