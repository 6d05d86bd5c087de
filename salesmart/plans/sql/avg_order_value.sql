, outlet_kpis AS (
    SELECT distributor_id, CAST(year(transaction_date) AS BIGINT) AS year,
           CAST(month(transaction_date) AS BIGINT) AS month,
           CAST(sum(CAST(revenue_ngn AS DECIMAL(18,4))) AS DOUBLE) AS revenue,
           CAST(sum(CAST(gross_profit_ngn AS DECIMAL(18,4))) AS DOUBLE) AS profit,
           count(DISTINCT transaction_id) AS transactions,
           count(*) FILTER (WHERE is_returned) AS returns
    FROM stg_transactions GROUP BY ALL
)
SELECT distributor_id, year, month,
       CASE WHEN transactions > 0 THEN revenue / transactions ELSE 0.0 END AS avg_order_value_ngn
FROM outlet_kpis
