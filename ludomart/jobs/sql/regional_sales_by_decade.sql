SELECT decade, round(sum(COLUMNS('(na|jp|pal|other|total)_sales')::DECIMAL(24, 10)), 1)::DOUBLE
FROM $flat
WHERE sold IS NOT NULL AND decade IS NOT NULL
GROUP BY decade
ORDER BY decade
