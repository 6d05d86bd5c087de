SELECT 'stg_transactions' AS table_name, count(*) AS row_count FROM stg_transactions
UNION ALL SELECT 'stg_products', count(*) FROM stg_products
UNION ALL SELECT 'stg_distributors', count(*) FROM stg_distributors
UNION ALL SELECT 'stg_salespersons', count(*) FROM stg_salespersons
UNION ALL SELECT 'stg_monthly_targets', count(*) FROM stg_monthly_targets
UNION ALL SELECT 'stg_date', count(*) FROM stg_date
