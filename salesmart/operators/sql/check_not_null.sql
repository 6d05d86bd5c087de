-- Generated from the declared data-quality rules; one branch per rule.
SELECT 'stg_transactions' AS model, 'transaction_id' AS column_name, CAST(to_json(x) AS VARCHAR) AS record
FROM stg_transactions AS x WHERE transaction_id IS NULL
UNION ALL
SELECT 'stg_transactions' AS model, 'product_id' AS column_name, CAST(to_json(x) AS VARCHAR) AS record
FROM stg_transactions AS x WHERE product_id IS NULL
UNION ALL
SELECT 'stg_transactions' AS model, 'distributor_id' AS column_name, CAST(to_json(x) AS VARCHAR) AS record
FROM stg_transactions AS x WHERE distributor_id IS NULL
UNION ALL
SELECT 'stg_transactions' AS model, 'salesperson_id' AS column_name, CAST(to_json(x) AS VARCHAR) AS record
FROM stg_transactions AS x WHERE salesperson_id IS NULL
UNION ALL
SELECT 'stg_transactions' AS model, 'revenue_ngn' AS column_name, CAST(to_json(x) AS VARCHAR) AS record
FROM stg_transactions AS x WHERE revenue_ngn IS NULL
UNION ALL
SELECT 'stg_products' AS model, 'product_id' AS column_name, CAST(to_json(x) AS VARCHAR) AS record
FROM stg_products AS x WHERE product_id IS NULL
UNION ALL
SELECT 'stg_products' AS model, 'product_name' AS column_name, CAST(to_json(x) AS VARCHAR) AS record
FROM stg_products AS x WHERE product_name IS NULL
UNION ALL
SELECT 'stg_products' AS model, 'unit_price_ngn' AS column_name, CAST(to_json(x) AS VARCHAR) AS record
FROM stg_products AS x WHERE unit_price_ngn IS NULL
UNION ALL
SELECT 'stg_products' AS model, 'unit_cost_ngn' AS column_name, CAST(to_json(x) AS VARCHAR) AS record
FROM stg_products AS x WHERE unit_cost_ngn IS NULL
UNION ALL
SELECT 'stg_distributors' AS model, 'distributor_id' AS column_name, CAST(to_json(x) AS VARCHAR) AS record
FROM stg_distributors AS x WHERE distributor_id IS NULL
UNION ALL
SELECT 'stg_distributors' AS model, 'distributor_name' AS column_name, CAST(to_json(x) AS VARCHAR) AS record
FROM stg_distributors AS x WHERE distributor_name IS NULL
UNION ALL
SELECT 'stg_distributors' AS model, 'onboarding_date' AS column_name, CAST(to_json(x) AS VARCHAR) AS record
FROM stg_distributors AS x WHERE onboarding_date IS NULL
UNION ALL
SELECT 'stg_salespersons' AS model, 'salesperson_id' AS column_name, CAST(to_json(x) AS VARCHAR) AS record
FROM stg_salespersons AS x WHERE salesperson_id IS NULL
UNION ALL
SELECT 'stg_salespersons' AS model, 'salesperson_name' AS column_name, CAST(to_json(x) AS VARCHAR) AS record
FROM stg_salespersons AS x WHERE salesperson_name IS NULL
UNION ALL
SELECT 'stg_salespersons' AS model, 'monthly_target_ngn' AS column_name, CAST(to_json(x) AS VARCHAR) AS record
FROM stg_salespersons AS x WHERE monthly_target_ngn IS NULL
UNION ALL
SELECT 'stg_monthly_targets' AS model, 'record_id' AS column_name, CAST(to_json(x) AS VARCHAR) AS record
FROM stg_monthly_targets AS x WHERE record_id IS NULL
UNION ALL
SELECT 'stg_monthly_targets' AS model, 'salesperson_id' AS column_name, CAST(to_json(x) AS VARCHAR) AS record
FROM stg_monthly_targets AS x WHERE salesperson_id IS NULL
UNION ALL
SELECT 'stg_monthly_targets' AS model, 'target_revenue_ngn' AS column_name, CAST(to_json(x) AS VARCHAR) AS record
FROM stg_monthly_targets AS x WHERE target_revenue_ngn IS NULL
UNION ALL
SELECT 'stg_monthly_targets' AS model, 'achievement_pct' AS column_name, CAST(to_json(x) AS VARCHAR) AS record
FROM stg_monthly_targets AS x WHERE achievement_pct IS NULL
UNION ALL
SELECT 'stg_date' AS model, 'date_key' AS column_name, CAST(to_json(x) AS VARCHAR) AS record
FROM stg_date AS x WHERE date_key IS NULL
UNION ALL
SELECT 'stg_date' AS model, 'year' AS column_name, CAST(to_json(x) AS VARCHAR) AS record
FROM stg_date AS x WHERE year IS NULL
UNION ALL
SELECT 'stg_date' AS model, 'month' AS column_name, CAST(to_json(x) AS VARCHAR) AS record
FROM stg_date AS x WHERE month IS NULL
UNION ALL
SELECT 'distributor_summary_mart' AS model, 'distributor_id' AS column_name, CAST(to_json(x) AS VARCHAR) AS record
FROM distributor_summary AS x WHERE distributor_id IS NULL
UNION ALL
SELECT 'distributor_summary_mart' AS model, 'total_revenue_ngn' AS column_name, CAST(to_json(x) AS VARCHAR) AS record
FROM distributor_summary AS x WHERE total_revenue_ngn IS NULL
