SELECT CAST(year(transaction_date) AS BIGINT) AS year,
       CAST(month(transaction_date) AS BIGINT) AS month, count(*) AS row_count
FROM stg_transactions GROUP BY ALL
