-- Failures per declared data-quality rule (one branch per rule).
, quality AS (
SELECT 'stg_transactions' AS model, 'transaction_id' AS column_name, 'unique' AS check_name, CAST((SELECT count(*) FROM (SELECT transaction_id FROM stg_transactions WHERE transaction_id IS NOT NULL GROUP BY transaction_id HAVING count(*) > 1)) AS BIGINT) AS failures
UNION ALL
SELECT 'stg_transactions' AS model, 'transaction_id' AS column_name, 'not_null' AS check_name, CAST((SELECT count(*) FROM stg_transactions WHERE transaction_id IS NULL) AS BIGINT) AS failures
UNION ALL
SELECT 'stg_transactions' AS model, 'product_id' AS column_name, 'not_null' AS check_name, CAST((SELECT count(*) FROM stg_transactions WHERE product_id IS NULL) AS BIGINT) AS failures
UNION ALL
SELECT 'stg_transactions' AS model, 'distributor_id' AS column_name, 'not_null' AS check_name, CAST((SELECT count(*) FROM stg_transactions WHERE distributor_id IS NULL) AS BIGINT) AS failures
UNION ALL
SELECT 'stg_transactions' AS model, 'salesperson_id' AS column_name, 'not_null' AS check_name, CAST((SELECT count(*) FROM stg_transactions WHERE salesperson_id IS NULL) AS BIGINT) AS failures
UNION ALL
SELECT 'stg_transactions' AS model, 'revenue_ngn' AS column_name, 'not_null' AS check_name, CAST((SELECT count(*) FROM stg_transactions WHERE revenue_ngn IS NULL) AS BIGINT) AS failures
UNION ALL
SELECT 'stg_transactions' AS model, 'transaction_status' AS column_name, 'accepted_values' AS check_name, CAST((SELECT count(DISTINCT transaction_status) FROM stg_transactions WHERE transaction_status IS NOT NULL AND transaction_status NOT IN ('Completed', 'Pending', 'Returned')) AS BIGINT) AS failures
UNION ALL
SELECT 'stg_transactions' AS model, 'is_returned' AS column_name, 'accepted_values' AS check_name, CAST((SELECT count(DISTINCT is_returned) FROM stg_transactions WHERE is_returned IS NOT NULL AND is_returned NOT IN (true, false)) AS BIGINT) AS failures
UNION ALL
SELECT 'stg_transactions' AS model, 'product_id' AS column_name, 'relationships' AS check_name, CAST((SELECT count(*) FROM stg_transactions WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM stg_products WHERE product_id IS NOT NULL)) AS BIGINT) AS failures
UNION ALL
SELECT 'stg_transactions' AS model, 'salesperson_id' AS column_name, 'relationships' AS check_name, CAST((SELECT count(*) FROM stg_transactions WHERE salesperson_id IS NOT NULL AND salesperson_id NOT IN (SELECT salesperson_id FROM stg_salespersons WHERE salesperson_id IS NOT NULL)) AS BIGINT) AS failures
UNION ALL
SELECT 'stg_products' AS model, 'product_id' AS column_name, 'unique' AS check_name, CAST((SELECT count(*) FROM (SELECT product_id FROM stg_products WHERE product_id IS NOT NULL GROUP BY product_id HAVING count(*) > 1)) AS BIGINT) AS failures
UNION ALL
SELECT 'stg_products' AS model, 'product_id' AS column_name, 'not_null' AS check_name, CAST((SELECT count(*) FROM stg_products WHERE product_id IS NULL) AS BIGINT) AS failures
UNION ALL
SELECT 'stg_products' AS model, 'product_name' AS column_name, 'not_null' AS check_name, CAST((SELECT count(*) FROM stg_products WHERE product_name IS NULL) AS BIGINT) AS failures
UNION ALL
SELECT 'stg_products' AS model, 'unit_price_ngn' AS column_name, 'not_null' AS check_name, CAST((SELECT count(*) FROM stg_products WHERE unit_price_ngn IS NULL) AS BIGINT) AS failures
UNION ALL
SELECT 'stg_products' AS model, 'unit_cost_ngn' AS column_name, 'not_null' AS check_name, CAST((SELECT count(*) FROM stg_products WHERE unit_cost_ngn IS NULL) AS BIGINT) AS failures
UNION ALL
SELECT 'stg_products' AS model, 'category' AS column_name, 'accepted_values' AS check_name, CAST((SELECT count(DISTINCT category) FROM stg_products WHERE category IS NOT NULL AND category NOT IN ('Beverages', 'Snacks', 'Dairy', 'Cereals', 'Condiments', 'Uncategorized')) AS BIGINT) AS failures
UNION ALL
SELECT 'stg_distributors' AS model, 'distributor_id' AS column_name, 'unique' AS check_name, CAST((SELECT count(*) FROM (SELECT distributor_id FROM stg_distributors WHERE distributor_id IS NOT NULL GROUP BY distributor_id HAVING count(*) > 1)) AS BIGINT) AS failures
UNION ALL
SELECT 'stg_distributors' AS model, 'distributor_id' AS column_name, 'not_null' AS check_name, CAST((SELECT count(*) FROM stg_distributors WHERE distributor_id IS NULL) AS BIGINT) AS failures
UNION ALL
SELECT 'stg_distributors' AS model, 'distributor_name' AS column_name, 'not_null' AS check_name, CAST((SELECT count(*) FROM stg_distributors WHERE distributor_name IS NULL) AS BIGINT) AS failures
UNION ALL
SELECT 'stg_distributors' AS model, 'onboarding_date' AS column_name, 'not_null' AS check_name, CAST((SELECT count(*) FROM stg_distributors WHERE onboarding_date IS NULL) AS BIGINT) AS failures
UNION ALL
SELECT 'stg_distributors' AS model, 'region' AS column_name, 'accepted_values' AS check_name, CAST((SELECT count(DISTINCT region) FROM stg_distributors WHERE region IS NOT NULL AND region NOT IN ('Abuja', 'Lagos', 'North West', 'South East', 'South West', 'North East', 'Unknown Region')) AS BIGINT) AS failures
UNION ALL
SELECT 'stg_salespersons' AS model, 'salesperson_id' AS column_name, 'unique' AS check_name, CAST((SELECT count(*) FROM (SELECT salesperson_id FROM stg_salespersons WHERE salesperson_id IS NOT NULL GROUP BY salesperson_id HAVING count(*) > 1)) AS BIGINT) AS failures
UNION ALL
SELECT 'stg_salespersons' AS model, 'salesperson_id' AS column_name, 'not_null' AS check_name, CAST((SELECT count(*) FROM stg_salespersons WHERE salesperson_id IS NULL) AS BIGINT) AS failures
UNION ALL
SELECT 'stg_salespersons' AS model, 'salesperson_name' AS column_name, 'not_null' AS check_name, CAST((SELECT count(*) FROM stg_salespersons WHERE salesperson_name IS NULL) AS BIGINT) AS failures
UNION ALL
SELECT 'stg_salespersons' AS model, 'monthly_target_ngn' AS column_name, 'not_null' AS check_name, CAST((SELECT count(*) FROM stg_salespersons WHERE monthly_target_ngn IS NULL) AS BIGINT) AS failures
UNION ALL
SELECT 'stg_monthly_targets' AS model, 'record_id' AS column_name, 'unique' AS check_name, CAST((SELECT count(*) FROM (SELECT record_id FROM stg_monthly_targets WHERE record_id IS NOT NULL GROUP BY record_id HAVING count(*) > 1)) AS BIGINT) AS failures
UNION ALL
SELECT 'stg_monthly_targets' AS model, 'record_id' AS column_name, 'not_null' AS check_name, CAST((SELECT count(*) FROM stg_monthly_targets WHERE record_id IS NULL) AS BIGINT) AS failures
UNION ALL
SELECT 'stg_monthly_targets' AS model, 'salesperson_id' AS column_name, 'not_null' AS check_name, CAST((SELECT count(*) FROM stg_monthly_targets WHERE salesperson_id IS NULL) AS BIGINT) AS failures
UNION ALL
SELECT 'stg_monthly_targets' AS model, 'target_revenue_ngn' AS column_name, 'not_null' AS check_name, CAST((SELECT count(*) FROM stg_monthly_targets WHERE target_revenue_ngn IS NULL) AS BIGINT) AS failures
UNION ALL
SELECT 'stg_monthly_targets' AS model, 'achievement_pct' AS column_name, 'not_null' AS check_name, CAST((SELECT count(*) FROM stg_monthly_targets WHERE achievement_pct IS NULL) AS BIGINT) AS failures
UNION ALL
SELECT 'stg_monthly_targets' AS model, 'salesperson_id' AS column_name, 'relationships' AS check_name, CAST((SELECT count(*) FROM stg_monthly_targets WHERE salesperson_id IS NOT NULL AND salesperson_id NOT IN (SELECT salesperson_id FROM stg_salespersons WHERE salesperson_id IS NOT NULL)) AS BIGINT) AS failures
UNION ALL
SELECT 'stg_date' AS model, 'date_key' AS column_name, 'unique' AS check_name, CAST((SELECT count(*) FROM (SELECT date_key FROM stg_date WHERE date_key IS NOT NULL GROUP BY date_key HAVING count(*) > 1)) AS BIGINT) AS failures
UNION ALL
SELECT 'stg_date' AS model, 'date_key' AS column_name, 'not_null' AS check_name, CAST((SELECT count(*) FROM stg_date WHERE date_key IS NULL) AS BIGINT) AS failures
UNION ALL
SELECT 'stg_date' AS model, 'year' AS column_name, 'not_null' AS check_name, CAST((SELECT count(*) FROM stg_date WHERE year IS NULL) AS BIGINT) AS failures
UNION ALL
SELECT 'stg_date' AS model, 'month' AS column_name, 'not_null' AS check_name, CAST((SELECT count(*) FROM stg_date WHERE month IS NULL) AS BIGINT) AS failures
UNION ALL
SELECT 'stg_date' AS model, 'month' AS column_name, 'accepted_values' AS check_name, CAST((SELECT count(DISTINCT month) FROM stg_date WHERE month IS NOT NULL AND month NOT IN (1, 2, 3, 4, 5, 6, 7, 8, 9, 10, 11, 12)) AS BIGINT) AS failures
UNION ALL
SELECT 'distributor_summary_mart' AS model, 'distributor_id' AS column_name, 'not_null' AS check_name, CAST((SELECT count(*) FROM distributor_summary WHERE distributor_id IS NULL) AS BIGINT) AS failures
UNION ALL
SELECT 'distributor_summary_mart' AS model, 'total_revenue_ngn' AS column_name, 'not_null' AS check_name, CAST((SELECT count(*) FROM distributor_summary WHERE total_revenue_ngn IS NULL) AS BIGINT) AS failures
)
