, person_months AS (
    SELECT salesperson_id,
           CAST(year(transaction_date) AS BIGINT) AS year,
           CAST(month(transaction_date) AS BIGINT) AS month,
           CAST(sum(CAST(revenue_ngn AS DECIMAL(18,4))) AS DOUBLE) AS revenue_ngn
    FROM stg_transactions GROUP BY ALL
)
SELECT c.salesperson_id, c.year, c.month, c.revenue_ngn, p.revenue_ngn AS prev_revenue_ngn,
       CASE WHEN p.revenue_ngn <> 0
            THEN (c.revenue_ngn - p.revenue_ngn) / p.revenue_ngn * 100 END AS growth_pct
FROM person_months c
LEFT JOIN person_months p
       ON p.salesperson_id = c.salesperson_id
      AND p.year * 12 + p.month = c.year * 12 + c.month - 1
