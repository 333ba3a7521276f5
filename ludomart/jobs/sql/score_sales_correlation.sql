WITH ranked AS (
    SELECT
        genre,
        critic_score AS x,
        total_sales AS y,
        rank() OVER (PARTITION BY genre ORDER BY x) + count(*) OVER (PARTITION BY genre, x) / 2
            AS x_rank,
        rank() OVER (PARTITION BY genre ORDER BY y) + count(*) OVER (PARTITION BY genre, y) / 2
            AS y_rank
    FROM $silver
    WHERE genre IS NOT NULL AND has_sales AND has_score
)
SELECT
    genre,
    count(*) AS listings,
    CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END AS pearson,
    CASE WHEN pearson IS NOT NULL THEN corr(x_rank, y_rank) END AS spearman
FROM ranked
GROUP BY genre
