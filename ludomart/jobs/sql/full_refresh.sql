SELECT table_name, first_run.row_count AS rows_before, second_run.row_count AS rows_after
FROM $warehouse_census first_run
JOIN (WITH game_listings AS $csv_records FROM $warehouse_census) second_run USING (table_name)
