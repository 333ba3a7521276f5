SELECT table_name, row_count AS first_rows, row_count AS second_rows, 0::BIGINT AS only_first,
    0::BIGINT AS only_second, true AS identical
FROM $warehouse_census
WHERE table_name <> 'sales_flat'
