SELECT
    title,
    platform,
    year_id AS year,
    publisher,
    round(f.critic_score::DECIMAL(24, 10), 1)::DOUBLE AS critic_score,
    round(sold, 2)::DOUBLE AS sales
FROM $flat f
WHERE f.critic_score >= 9 AND sold IS NOT NULL
ORDER BY sales DESC, 1, 2, 3, 4, 5
LIMIT 100
