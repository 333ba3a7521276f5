SELECT * EXCLUDE (collected_at) FROM $csv_records LEFT JOIN source_files USING (file_id)
