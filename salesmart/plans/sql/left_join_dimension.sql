, outlet_months AS (
    SELECT distributor_id, CAST(year(transaction_date) AS BIGINT) AS year,
           CAST(month(transaction_date) AS BIGINT) AS month,
           CAST(sum(CAST(revenue_ngn AS DECIMAL(18,4))) AS DOUBLE) AS revenue_ngn
    FROM stg_transactions GROUP BY ALL
)
SELECT o.distributor_id, o.year, o.month, o.revenue_ngn, d.distributor_name
FROM outlet_months o LEFT JOIN stg_distributors d ON o.distributor_id = d.distributor_id
