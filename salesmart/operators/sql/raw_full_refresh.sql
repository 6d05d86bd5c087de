SELECT 'raw_transactions' AS table_name, count(*) AS row_count FROM raw_transactions
