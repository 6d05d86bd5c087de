, outlet_months AS (
    SELECT distributor_id,
           CAST(year(transaction_date) AS BIGINT) AS year,
           CAST(month(transaction_date) AS BIGINT) AS month,
           sum(CAST(revenue_ngn AS DECIMAL(18,4))) AS revenue
    FROM stg_transactions GROUP BY ALL
)
SELECT c.distributor_id, c.year, c.month, CAST(c.revenue AS DOUBLE) AS revenue_ngn,
       CAST(sum(p.revenue) AS DOUBLE) AS rolling_3m_revenue_ngn,
       count(*) AS months_with_sales
FROM outlet_months c
JOIN outlet_months p
  ON p.distributor_id = c.distributor_id
 AND p.year * 12 + p.month BETWEEN c.year * 12 + c.month - 2 AND c.year * 12 + c.month
GROUP BY c.distributor_id, c.year, c.month, c.revenue
