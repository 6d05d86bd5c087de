SELECT distributor_id, CAST(year(transaction_date) AS BIGINT) AS year,
       CAST(month(transaction_date) AS BIGINT) AS month,
       count(DISTINCT transaction_id) AS total_transactions
FROM stg_transactions GROUP BY ALL
