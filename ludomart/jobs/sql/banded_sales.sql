-- Silver rows that have sales, with their band of critic score.
SELECT
    *,
    CASE
        WHEN critic_score IS NULL THEN 'unscored'
        ELSE ['0-5', '6-6,9', '7-7,9', '8-8,9', '9-10'][
            least(greatest(floor(critic_score)::INT, 5), 9) - 4]
    END AS score_band
FROM $silver
WHERE has_sales
