-- The flat view with total sales as an exact decimal, `sold`.
SELECT *, total_sales::DECIMAL(24, 10) AS sold FROM $gold_build
