SELECT distributor_id, CAST(year(transaction_date) AS BIGINT) AS year,
       CAST(month(transaction_date) AS BIGINT) AS month,
       count(*) FILTER (WHERE is_returned) AS total_returns
FROM stg_transactions GROUP BY ALL
