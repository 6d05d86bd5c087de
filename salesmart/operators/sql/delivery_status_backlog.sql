SELECT distributor_id, CAST(year(transaction_date) AS BIGINT) AS year,
       CAST(month(transaction_date) AS BIGINT) AS month,
       count(*) AS rows,
       CAST(sum(CAST(revenue_ngn AS DECIMAL(18,4))) AS DOUBLE) AS revenue_ngn,
       min(transaction_date) AS oldest_sale_date,
       CAST(max(DATE '2025-12-31' - transaction_date) AS BIGINT) AS max_age_days
FROM stg_transactions WHERE delivery_status = 'In Transit'
GROUP BY ALL
