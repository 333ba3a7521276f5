WITH RECURSIVE publishers AS (
    SELECT publisher, coalesce(sum(sold), 0) AS sold
    FROM $silver
    WHERE publisher IS NOT NULL
    GROUP BY publisher
), links AS (
    SELECT publisher AS here, publisher_group AS onward FROM publisher_aliases WHERE here <> onward
), walks (publisher, path) AS (
    SELECT publisher, [publisher] FROM publishers
    UNION ALL
    SELECT publisher, list_append(path, onward)
    FROM walks JOIN links ON here = path[-1]
    WHERE NOT list_contains(path, onward)
)
SELECT
    publisher,
    coalesce(list_min(path[list_position(path, onward):]), path[-1]) AS root_group,
    (list_position(path, root_group) - 1)::INT AS hops,
    onward IS NOT NULL AS in_loop,
    sold::DOUBLE AS sales,
    (sum(sold) OVER (PARTITION BY root_group))::DOUBLE AS group_sales
FROM walks
JOIN publishers USING (publisher)
LEFT JOIN links ON here = path[-1]
WHERE onward IS NULL OR list_contains(path, onward)
