SELECT 'product' AS entity_type, product_id AS entity_id, count(*) AS rows,
       CAST(sum(CAST(revenue_ngn AS DECIMAL(18,4))) AS DOUBLE) AS revenue_ngn,
       max(transaction_date) AS last_date
FROM stg_transactions
WHERE product_id IN (SELECT product_id FROM stg_products WHERE is_active = false)
GROUP BY product_id
UNION ALL
SELECT 'distributor', distributor_id, count(*),
       CAST(sum(CAST(revenue_ngn AS DECIMAL(18,4))) AS DOUBLE), max(transaction_date)
FROM stg_transactions
WHERE distributor_id IN (SELECT distributor_id FROM stg_distributors WHERE is_active = false)
GROUP BY distributor_id
