SELECT
    grouping(decade, platform_family, genre)::INT AS level,
    decade,
    platform_family,
    genre,
    count(*) AS listings,
    count(DISTINCT title) AS titles,
    sum(sold)::DOUBLE AS sales,
    avg(critic_score) AS avg_score
FROM $flat
GROUP BY CUBE (decade, platform_family, genre)
