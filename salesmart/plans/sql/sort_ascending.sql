SELECT p.category, CAST(year(t.transaction_date) AS BIGINT) AS year,
       CAST(month(t.transaction_date) AS BIGINT) AS month,
       CAST(sum(CAST(t.revenue_ngn AS DECIMAL(18,4))) AS DOUBLE) AS revenue_ngn
FROM stg_transactions t JOIN stg_products p ON t.product_id = p.product_id
GROUP BY ALL
ORDER BY category, year, month
