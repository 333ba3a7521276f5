SELECT row_number() OVER (ORDER BY title NULLS FIRST) AS position, title, developer
FROM $dim_title
