SELECT DISTINCT genre, is_generic_genre FROM $silver
