-- The rows of `raw`, which the enclosing statement defines, under the cleaning rules.
WITH rules AS (
    SELECT
        *,
        list_transform(
            [img, title, console, genre, publisher, developer],
            lambda t: regexp_replace(trim(t, ' '), '[\t\n\v\f\r ]+', ' ', 'g')
        ) AS texts,
        list_transform(
            [critic_score, total_sales, na_sales, jp_sales, pal_sales, other_sales],
            lambda t: CASE
                WHEN regexp_full_match(t, '-?[0-9]+(\.[0-9]+)?') AND try_cast(t AS DOUBLE) >= 0
                THEN abs(try_cast(t AS DOUBLE))
            END
        ) AS numbers,
        list_transform(
            [trim(release_date, ' '), trim(last_update, ' ')],
            lambda t: CASE
                WHEN regexp_full_match(t, '[0-9]{2}-[0-9]{2}-[0-9]{4}') AND t NOT LIKE '%0000'
                THEN try_strptime(t, '%d-%m-%Y')::DATE
            END
        ) AS days
    FROM raw
)
SELECT
    * EXCLUDE (texts, numbers, days, console) REPLACE (
        texts[1] AS img,
        texts[2] AS title,
        texts[4] AS genre,
        CASE WHEN upper(trim(publisher, ' ')) <> 'UNKNOWN' THEN texts[5] END AS publisher,
        CASE WHEN upper(trim(developer, ' ')) <> 'UNKNOWN' THEN texts[6] END AS developer,
        CASE WHEN numbers[1] <= 10 THEN numbers[1] END AS critic_score,
        numbers[2] AS total_sales,
        numbers[3] AS na_sales,
        numbers[4] AS jp_sales,
        numbers[5] AS pal_sales,
        numbers[6] AS other_sales,
        days[1] AS release_date,
        days[2] AS last_update
    ),
    texts[3] AS platform_code,
    [img, title, console, genre, publisher, developer, critic_score, total_sales, na_sales,
        jp_sales, pal_sales, other_sales, release_date, last_update] AS raw_values
FROM rules
