-- Shares are rounded half up in whole tenths, since DuckDB divides decimals as doubles.
WITH leaders AS (
    SELECT decade, platform, (round(sum(sold), 1) * 10)::HUGEINT AS tenths
    FROM $flat
    WHERE sold IS NOT NULL AND decade IS NOT NULL
    GROUP BY decade, platform
    QUALIFY row_number() OVER (PARTITION BY decade ORDER BY tenths DESC, platform) <= 5
)
SELECT
    decade,
    platform,
    tenths / 10 AS sales,
    (2000 * tenths + sum(tenths) OVER five) // nullif(2 * sum(tenths) OVER five, 0) / 10
        AS share_pct
FROM leaders
WINDOW five AS (PARTITION BY decade)
ORDER BY decade, sales DESC, platform
