WITH meant AS (
    SELECT u.platform_code, m.platform, m.platform_family
    FROM $unmapped_platforms u JOIN platform_map m ON m.platform_code = u.suggested_code
)
SELECT
    f.title,
    f.platform_code,
    f.platform AS old_platform,
    coalesce(m.platform, f.platform) AS new_platform,
    f.platform_family AS old_platform_family,
    coalesce(m.platform_family, f.platform_family) AS new_platform_family,
    f.publisher_group AS old_publisher_group,
    r.root_group AS new_publisher_group,
    f.total_sales
FROM $gold_build f
LEFT JOIN meant m ON m.platform_code = f.platform_code
LEFT JOIN $publisher_alias_roots r ON r.publisher = f.publisher
WHERE old_platform <> new_platform
    OR old_platform_family <> new_platform_family
    OR old_publisher_group <> new_publisher_group
