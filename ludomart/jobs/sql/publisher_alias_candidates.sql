-- Compares all pairs. Past their common start, names one edit apart are equal but for one place.
WITH names AS (
    SELECT
        publisher,
        publisher_group,
        count(*) AS listings,
        translate(publisher, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS name
    FROM $silver
    WHERE length(publisher) >= 5
    GROUP BY publisher, publisher_group
), pairs AS (
    SELECT
        a,
        b,
        len([i FOR i IN range(1, length(a.name) + 1) IF a.name[:i] = b.name[:i]]) AS common
    FROM names a
    JOIN names b ON a.publisher < b.publisher AND a.publisher_group <> b.publisher_group
    WHERE abs(length(a.name) - length(b.name)) <= 1 AND levenshtein(a.name, b.name) <= 4
)
SELECT
    a.publisher AS publisher_a,
    b.publisher AS publisher_b,
    (a.name <> b.name)::INT AS distance,
    a.listings AS listings_a,
    b.listings AS listings_b
FROM pairs
WHERE a.name[common + 2:] IN (b.name[common + 1:], b.name[common + 2:])
    OR a.name[common + 1:] = b.name[common + 2:]
