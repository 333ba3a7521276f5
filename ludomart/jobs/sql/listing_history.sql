WITH raw AS (SELECT DISTINCT * FROM listing_updates), latest AS (
    SELECT *, (total_sales, critic_score, publisher) AS state
    FROM $cleaned
    QUALIFY update_id = max(update_id) OVER (PARTITION BY title, platform_code, changed_at)
), openings AS (
    FROM latest
    QUALIFY state IS DISTINCT FROM
        lag(state) OVER (PARTITION BY title, platform_code ORDER BY changed_at)
)
SELECT
    title,
    platform_code,
    (row_number() OVER listing)::INT AS version,
    total_sales,
    critic_score,
    publisher,
    changed_at AS valid_from,
    lead(changed_at) OVER listing AS valid_to,
    valid_to IS NULL AS is_current
FROM openings
WINDOW listing AS (PARTITION BY title, platform_code ORDER BY changed_at)
