WITH RECURSIVE sightings AS (
    SELECT
        title,
        img,
        translate(
            regexp_replace(title, '[^A-Za-z0-9\x{80}-\x{9F}\x{A1}-\x{10FFFF}]', '', 'g'),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
            'abcdefghijklmnopqrstuvwxyz'
        ) AS name
    FROM $conform_listings
    WHERE name <> ''
), marks AS (
    SELECT title, 'name ' || name AS mark FROM sightings
    UNION
    SELECT title, 'cover ' || img FROM sightings
    WHERE trim(img, ' ') <> '' AND img NOT ILIKE '%default.jpg%'
), links AS (
    SELECT DISTINCT a.title AS here, b.title AS onward FROM marks a JOIN marks b USING (mark)
), reached (title, other) AS (
    SELECT here, onward FROM links
    UNION
    SELECT title, onward FROM reached JOIN links ON here = other
)
SELECT title, min(other) AS cluster_title, count(*) AS cluster_size
FROM reached
GROUP BY title
