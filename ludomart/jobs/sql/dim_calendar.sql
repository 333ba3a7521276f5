SELECT DISTINCT year_id, decade, in_coverage FROM $flat WHERE year_id IS NOT NULL
