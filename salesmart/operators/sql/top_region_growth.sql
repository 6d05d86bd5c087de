, region_months AS (
    SELECT r.region, d.month,
           CAST(sum(CAST(t.revenue_ngn AS DECIMAL(18,4))) AS DOUBLE) AS revenue
    FROM stg_transactions t
    JOIN stg_distributors r ON t.distributor_id = r.distributor_id
    JOIN stg_date d ON t.transaction_date = d.date_key
    WHERE d.year = 2025 AND d.quarter = 3
    GROUP BY r.region, d.month
), growth AS (
    SELECT region, month, revenue,
           lag(revenue) OVER (PARTITION BY region ORDER BY month) AS previous
    FROM region_months
)
SELECT region,
       fsum(CASE WHEN previous <> 0 THEN (revenue - previous) / previous * 100 END)
         / count(CASE WHEN previous <> 0 THEN 1 END) AS avg_growth_pct
FROM growth
GROUP BY region
HAVING count(CASE WHEN previous <> 0 THEN 1 END) > 0
ORDER BY avg_growth_pct DESC, region ASC
LIMIT 1
