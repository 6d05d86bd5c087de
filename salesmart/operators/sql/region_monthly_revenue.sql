SELECT d.region,
       CAST(year(t.transaction_date) AS BIGINT) AS year,
       CAST(month(t.transaction_date) AS BIGINT) AS month,
       CAST(sum(CAST(t.revenue_ngn AS DECIMAL(18,4))) AS DOUBLE) AS revenue_ngn,
       CAST(sum(CAST(t.gross_profit_ngn AS DECIMAL(18,4))) AS DOUBLE) AS gross_profit_ngn,
       count(DISTINCT t.transaction_id) AS transactions,
       count(*) FILTER (WHERE t.is_returned) AS returns
FROM stg_transactions t
LEFT JOIN stg_distributors d ON t.distributor_id = d.distributor_id
GROUP BY ALL
