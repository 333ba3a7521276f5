SELECT
    (row_number() OVER (ORDER BY sales, genre, publisher))::INT AS position,
    genre,
    publisher,
    genre || ' × ' || publisher AS label,
    sales
FROM $top_genre_publisher
