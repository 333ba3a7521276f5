WITH shares AS (
    SELECT
        decade,
        genre,
        publisher_group,
        sum(sold) AS own,
        100 * own / nullif(sum(own) OVER (PARTITION BY decade, genre), 0) AS share,
        row_number() OVER (PARTITION BY decade, genre ORDER BY own DESC, publisher_group) AS place
    FROM $flat
    WHERE sold IS NOT NULL AND decade IS NOT NULL AND genre IS NOT NULL AND publisher IS NOT NULL
    GROUP BY decade, genre, publisher_group
)
SELECT
    decade,
    genre,
    count(*) AS publisher_groups,
    sum(own)::DOUBLE AS sales,
    arg_min(publisher_group, place) AS leader,
    sum(share) FILTER (place <= 5) AS top5_share_pct,
    sum(share * share) AS hhi
FROM shares
GROUP BY decade, genre
