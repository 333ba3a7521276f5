WITH raw AS (FROM game_listings)
SELECT * RENAME (outcome AS reason)
FROM (SELECT file_id, title, platform_code, unnest(cells, recursive := true) FROM $cleaned_cells)
WHERE outcome IN ('malformed', 'out_of_range')
