SELECT DISTINCT publisher, publisher_group FROM $silver WHERE publisher IS NOT NULL
