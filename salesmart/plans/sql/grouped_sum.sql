SELECT distributor_id, CAST(year(transaction_date) AS BIGINT) AS year,
       CAST(month(transaction_date) AS BIGINT) AS month,
       CAST(sum(CAST(revenue_ngn AS DECIMAL(18,4))) AS DOUBLE) AS revenue_ngn,
       CAST(sum(quantity) AS BIGINT) AS quantity,
       CAST(sum(CAST(gross_profit_ngn AS DECIMAL(18,4))) AS DOUBLE) AS gross_profit_ngn
FROM stg_transactions GROUP BY ALL
