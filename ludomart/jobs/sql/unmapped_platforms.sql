SELECT
    platform_code,
    count(*) AS listings,
    sum(sold)::DOUBLE AS sales,
    min(release_year) AS first_year,
    max(release_year) AS last_year,
    (
        SELECT min(m.platform_code)
        FROM platform_map m
        WHERE lower(regexp_replace(m.platform_code, '[^A-Za-z0-9]', '', 'g'))
            = lower(regexp_replace(s.platform_code, '[^A-Za-z0-9]', '', 'g'))
    ) AS suggested_code
FROM $silver s
WHERE platform_code IS NOT NULL AND platform_code NOT IN (SELECT platform_code FROM platform_map)
GROUP BY platform_code
