SELECT p.product_name,
       CAST(sum(CAST(t.revenue_ngn AS DECIMAL(18,4))) AS DOUBLE) AS total_revenue
FROM stg_transactions t
JOIN stg_products p ON t.product_id = p.product_id
JOIN stg_date d ON t.transaction_date = d.date_key
WHERE d.year = 2025
GROUP BY p.product_name
ORDER BY total_revenue DESC, p.product_name ASC
LIMIT 5
