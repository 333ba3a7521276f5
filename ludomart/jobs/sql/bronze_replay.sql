SELECT 'past' AS state, * FROM (
    WITH received AS (FROM listing_updates WHERE epoch(received_at) < epoch(TIMESTAMP '2025-04-15'))
    FROM $replayed_figures
)
UNION ALL
SELECT 'latest', * FROM (WITH received AS (FROM listing_updates) FROM $replayed_figures)
