-- Each coefficient is the simple regression on the part of its variable that the other one
-- leaves unexplained (Frisch, Waugh and Lovell).
WITH points AS (
    SELECT genre, critic_score AS score, release_year - 2000 AS age, ln(1 + total_sales) AS y
    FROM $silver
    WHERE genre IS NOT NULL AND has_sales AND has_score AND release_year BETWEEN 1980 AND 2024
    QUALIFY count(*) OVER (PARTITION BY genre) >= 30
), links AS (
    SELECT genre, regr_slope(score, age) AS score_by_age, regr_slope(age, score) AS age_by_score
    FROM points
    GROUP BY genre
    HAVING min(score) < max(score) AND min(age) < max(age) AND regr_r2(score, age) < 1 - 1e-10
), fits AS (
    SELECT
        genre,
        regr_slope(y, score - score_by_age * age) AS score_coef,
        regr_slope(y, age - age_by_score * score) AS year_coef
    FROM points JOIN links USING (genre)
    GROUP BY genre
)
SELECT
    genre,
    count(*) AS listings,
    avg(y - score_coef * score - year_coef * age) AS intercept,
    score_coef,
    year_coef,
    CASE
        WHEN min(y) < max(y) THEN 1 - var_pop(y - score_coef * score - year_coef * age) / var_pop(y)
    END AS r2
FROM points
LEFT JOIN fits USING (genre)
GROUP BY genre, score_coef, year_coef
