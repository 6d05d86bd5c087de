-- Generated from the declared data-quality rules; one branch per rule.
SELECT 'stg_transactions' AS model, 'transaction_id' AS column_name, CAST(transaction_id AS VARCHAR) AS value, count(*) AS n_records
FROM stg_transactions WHERE transaction_id IS NOT NULL GROUP BY transaction_id HAVING count(*) > 1
UNION ALL
SELECT 'stg_products' AS model, 'product_id' AS column_name, CAST(product_id AS VARCHAR) AS value, count(*) AS n_records
FROM stg_products WHERE product_id IS NOT NULL GROUP BY product_id HAVING count(*) > 1
UNION ALL
SELECT 'stg_distributors' AS model, 'distributor_id' AS column_name, CAST(distributor_id AS VARCHAR) AS value, count(*) AS n_records
FROM stg_distributors WHERE distributor_id IS NOT NULL GROUP BY distributor_id HAVING count(*) > 1
UNION ALL
SELECT 'stg_salespersons' AS model, 'salesperson_id' AS column_name, CAST(salesperson_id AS VARCHAR) AS value, count(*) AS n_records
FROM stg_salespersons WHERE salesperson_id IS NOT NULL GROUP BY salesperson_id HAVING count(*) > 1
UNION ALL
SELECT 'stg_monthly_targets' AS model, 'record_id' AS column_name, CAST(record_id AS VARCHAR) AS value, count(*) AS n_records
FROM stg_monthly_targets WHERE record_id IS NOT NULL GROUP BY record_id HAVING count(*) > 1
UNION ALL
SELECT 'stg_date' AS model, 'date_key' AS column_name, CAST(date_key AS VARCHAR) AS value, count(*) AS n_records
FROM stg_date WHERE date_key IS NOT NULL GROUP BY date_key HAVING count(*) > 1
