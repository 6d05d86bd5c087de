, person_months AS (
    SELECT salesperson_id,
           CAST(year(transaction_date) AS BIGINT) AS year,
           CAST(month(transaction_date) AS BIGINT) AS month,
           CAST(sum(CAST(revenue_ngn AS DECIMAL(18,4))) AS DOUBLE) AS revenue
    FROM stg_transactions GROUP BY ALL
)
SELECT t.record_id, t.salesperson_id, t.year, t.month,
       t.actual_revenue_ngn AS sheet_actual_ngn,
       coalesce(m.revenue, 0.0) AS transactions_revenue_ngn,
       t.actual_revenue_ngn - coalesce(m.revenue, 0.0) AS difference_ngn
FROM stg_monthly_targets t
LEFT JOIN person_months m
       ON m.salesperson_id = t.salesperson_id AND m.year = t.year AND m.month = t.month
