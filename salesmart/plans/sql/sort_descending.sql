SELECT distributor_id, CAST(year(transaction_date) AS BIGINT) AS year,
       CAST(month(transaction_date) AS BIGINT) AS month,
       CAST(sum(CAST(revenue_ngn AS DECIMAL(18,4))) AS DOUBLE) AS revenue_ngn
FROM stg_transactions GROUP BY ALL
ORDER BY year DESC NULLS FIRST, month DESC NULLS FIRST, revenue_ngn DESC NULLS FIRST
