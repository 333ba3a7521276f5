FROM $warehouse_census WHERE table_name IN ('bronze_sales', 'fact_sales')
