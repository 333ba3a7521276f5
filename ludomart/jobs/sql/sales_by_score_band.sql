SELECT
    score_band,
    count(*) AS games,
    (floor(2000 * sum(sold))::HUGEINT + games) // (2 * games) / 1000 AS avg_sales
FROM $banded_sales
WHERE has_score
GROUP BY score_band
ORDER BY score_band
