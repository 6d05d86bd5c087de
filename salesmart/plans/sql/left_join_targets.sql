, person_months AS (
    SELECT salesperson_id, CAST(year(transaction_date) AS BIGINT) AS year,
           CAST(month(transaction_date) AS BIGINT) AS month,
           CAST(sum(CAST(revenue_ngn AS DECIMAL(18,4))) AS DOUBLE) AS revenue_ngn
    FROM stg_transactions GROUP BY ALL
)
SELECT s.salesperson_id, s.year, s.month, s.revenue_ngn, t.record_id, t.target_revenue_ngn
FROM person_months s
LEFT JOIN stg_monthly_targets t
       ON s.salesperson_id = t.salesperson_id AND s.year = t.year AND s.month = t.month
