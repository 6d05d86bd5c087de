SELECT 'raw' AS layer, 'raw_transactions' AS table_name, count(*) AS row_count FROM raw_transactions
UNION ALL SELECT 'raw', 'raw_products', count(*) FROM raw_products
UNION ALL SELECT 'raw', 'raw_distributors', count(*) FROM raw_distributors
UNION ALL SELECT 'raw', 'raw_salespersons', count(*) FROM raw_salespersons
UNION ALL SELECT 'raw', 'raw_monthly_targets', count(*) FROM raw_monthly_targets
UNION ALL SELECT 'raw', 'raw_date_table', count(*) FROM raw_date_table
UNION ALL SELECT 'staging', 'stg_transactions', count(*) FROM stg_transactions
UNION ALL SELECT 'staging', 'stg_products', count(*) FROM stg_products
UNION ALL SELECT 'staging', 'stg_distributors', count(*) FROM stg_distributors
UNION ALL SELECT 'staging', 'stg_salespersons', count(*) FROM stg_salespersons
UNION ALL SELECT 'staging', 'stg_monthly_targets', count(*) FROM stg_monthly_targets
UNION ALL SELECT 'staging', 'stg_date', count(*) FROM stg_date
UNION ALL SELECT 'marts', 'sales_performance_mart', count(*) FROM sales_performance
UNION ALL SELECT 'marts', 'distributor_summary_mart', count(*) FROM distributor_summary
