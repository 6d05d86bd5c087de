-- Generated from the declared data-quality rules; one branch per rule.
SELECT 'stg_transactions' AS model, 'transaction_status' AS column_name, CAST(transaction_status AS VARCHAR) AS value, count(*) AS n_records
FROM stg_transactions WHERE transaction_status IS NOT NULL AND transaction_status NOT IN ('Completed', 'Pending', 'Returned') GROUP BY transaction_status
UNION ALL
SELECT 'stg_transactions' AS model, 'is_returned' AS column_name, CAST(is_returned AS VARCHAR) AS value, count(*) AS n_records
FROM stg_transactions WHERE is_returned IS NOT NULL AND is_returned NOT IN (true, false) GROUP BY is_returned
UNION ALL
SELECT 'stg_products' AS model, 'category' AS column_name, CAST(category AS VARCHAR) AS value, count(*) AS n_records
FROM stg_products WHERE category IS NOT NULL AND category NOT IN ('Beverages', 'Snacks', 'Dairy', 'Cereals', 'Condiments', 'Uncategorized') GROUP BY category
UNION ALL
SELECT 'stg_distributors' AS model, 'region' AS column_name, CAST(region AS VARCHAR) AS value, count(*) AS n_records
FROM stg_distributors WHERE region IS NOT NULL AND region NOT IN ('Abuja', 'Lagos', 'North West', 'South East', 'South West', 'North East', 'Unknown Region') GROUP BY region
UNION ALL
SELECT 'stg_date' AS model, 'month' AS column_name, CAST(month AS VARCHAR) AS value, count(*) AS n_records
FROM stg_date WHERE month IS NOT NULL AND month NOT IN (1, 2, 3, 4, 5, 6, 7, 8, 9, 10, 11, 12) GROUP BY month
