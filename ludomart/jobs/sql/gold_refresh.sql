WITH listings AS $silver_upsert
FROM $flattened
