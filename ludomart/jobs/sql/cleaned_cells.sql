-- Cleaned rows with `cells`: the name, raw value and outcome of each of the 14 columns.
SELECT
    *,
    list_transform(
        list_zip(
            column_names,
            raw_values,
            [img, title, platform_code, genre, publisher, developer, critic_score::TEXT,
                total_sales::TEXT, na_sales::TEXT, jp_sales::TEXT, pal_sales::TEXT,
                other_sales::TEXT, release_date::TEXT, last_update::TEXT]
        ),
        lambda cell, i: {
            column_name: cell[1],
            raw_value: cell[2],
            outcome: CASE
                WHEN cell[2] IS NULL THEN 'missing'
                WHEN i <= 6 AND cell[3] IS NULL THEN 'unknown'
                WHEN i <= 6 AND cell[3] <> cell[2] THEN 'respaced'
                WHEN cell[3] IS NOT NULL THEN 'kept'
                WHEN i <= 12 AND regexp_full_match(cell[2], '-?[0-9]+(\.[0-9]+)?')
                THEN 'out_of_range'
                ELSE 'malformed'
            END
        }
    ) AS cells,
    list_has_any([cell.outcome FOR cell IN cells], ['malformed', 'out_of_range']) AS has_rejects
FROM (SELECT *, $declared_columns AS column_names FROM $cleaned)
