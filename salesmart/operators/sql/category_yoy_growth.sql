, category_months AS (
    SELECT p.category, d.month,
           coalesce(sum(CAST(t.revenue_ngn AS DECIMAL(18,4))) FILTER (WHERE d.year = 2024), 0) AS prior,
           coalesce(sum(CAST(t.revenue_ngn AS DECIMAL(18,4))) FILTER (WHERE d.year = 2025), 0) AS current
    FROM stg_transactions t
    JOIN stg_products p ON t.product_id = p.product_id
    JOIN stg_date d ON t.transaction_date = d.date_key
    WHERE d.year IN (2024, 2025)
    GROUP BY p.category, d.month
)
SELECT category, month, CAST(prior AS DOUBLE) AS revenue_prior,
       CAST(current AS DOUBLE) AS revenue_current,
       CASE WHEN prior <> 0
            THEN (CAST(current AS DOUBLE) - CAST(prior AS DOUBLE)) / CAST(prior AS DOUBLE) * 100
       END AS growth_pct
FROM category_months
