SELECT 'stg_transactions.product_id->stg_products' AS relation, count(*) AS orphan_rows,
       count(DISTINCT product_id) AS orphan_keys,
       coalesce(CAST(sum(CAST(revenue_ngn AS DECIMAL(18,4))) AS DOUBLE), 0.0) AS orphan_revenue_ngn
FROM stg_transactions
WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM stg_products)
UNION ALL
SELECT 'stg_transactions.distributor_id->stg_distributors', count(*), count(DISTINCT distributor_id),
       coalesce(CAST(sum(CAST(revenue_ngn AS DECIMAL(18,4))) AS DOUBLE), 0.0)
FROM stg_transactions
WHERE distributor_id IS NOT NULL AND distributor_id NOT IN (SELECT distributor_id FROM stg_distributors)
UNION ALL
SELECT 'stg_transactions.salesperson_id->stg_salespersons', count(*), count(DISTINCT salesperson_id),
       coalesce(CAST(sum(CAST(revenue_ngn AS DECIMAL(18,4))) AS DOUBLE), 0.0)
FROM stg_transactions
WHERE salesperson_id IS NOT NULL AND salesperson_id NOT IN (SELECT salesperson_id FROM stg_salespersons)
UNION ALL
SELECT 'stg_transactions.transaction_date->stg_date', count(*), count(DISTINCT transaction_date),
       coalesce(CAST(sum(CAST(revenue_ngn AS DECIMAL(18,4))) AS DOUBLE), 0.0)
FROM stg_transactions
WHERE transaction_date IS NOT NULL AND transaction_date NOT IN (SELECT date_key FROM stg_date)
UNION ALL
SELECT 'stg_monthly_targets.salesperson_id->stg_salespersons', count(*), count(DISTINCT salesperson_id),
       CAST(NULL AS DOUBLE)
FROM stg_monthly_targets
WHERE salesperson_id IS NOT NULL AND salesperson_id NOT IN (SELECT salesperson_id FROM stg_salespersons)
