WITH ranked AS (
    SELECT
        *,
        row_number() OVER (ORDER BY sales DESC, title, platform, year, publisher, critic_score)
            AS place
    FROM $top_acclaimed_titles
)
SELECT
    (row_number() OVER (ORDER BY sales, place))::INT AS position,
    left(title, 32) || printf(' (%.1f)', critic_score) AS label,
    sales
FROM ranked
WHERE place <= 15
