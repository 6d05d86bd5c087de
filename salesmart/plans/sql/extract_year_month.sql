SELECT transaction_id, CAST(year(transaction_date) AS BIGINT) AS year,
       CAST(month(transaction_date) AS BIGINT) AS month
FROM stg_transactions
