, region_months AS (
    SELECT d.region, CAST(year(t.transaction_date) AS BIGINT) AS year,
           CAST(month(t.transaction_date) AS BIGINT) AS month,
           CAST(sum(CAST(t.revenue_ngn AS DECIMAL(18,4))) AS DOUBLE) AS revenue
    FROM stg_transactions t JOIN stg_distributors d ON t.distributor_id = d.distributor_id
    GROUP BY ALL
)
SELECT region, year, month,
       CASE WHEN prev_rev <> 0 THEN (revenue - prev_rev) / prev_rev * 100 END AS growth_pct
FROM (SELECT *, lag(revenue) OVER (PARTITION BY region ORDER BY year, month) AS prev_rev
      FROM region_months)
