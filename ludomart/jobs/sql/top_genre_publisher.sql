SELECT genre, publisher, count(*) AS games, round(sum(sold), 1)::DOUBLE AS sales
FROM $flat
WHERE year_id BETWEEN 2010 AND 2019 AND sold IS NOT NULL AND publisher IS NOT NULL
GROUP BY genre, publisher
ORDER BY sales DESC, genre, publisher
LIMIT 10
