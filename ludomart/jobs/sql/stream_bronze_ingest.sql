FROM $bronze_ingest
