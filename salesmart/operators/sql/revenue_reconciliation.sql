, revenue_totals AS (
    SELECT 'stg_transactions' AS source, 1 AS ord,
           CAST(sum(CAST(revenue_ngn AS DECIMAL(18,4))) AS DOUBLE) AS total
    FROM stg_transactions
    UNION ALL
    SELECT 'sales_performance_mart', 2,
           CAST(sum(CAST(actual_revenue_ngn AS DECIMAL(18,4))) AS DOUBLE)
    FROM sales_performance
    UNION ALL
    SELECT 'distributor_summary_mart', 3,
           CAST(sum(CAST(total_revenue_ngn AS DECIMAL(18,4))) AS DOUBLE)
    FROM distributor_summary
)
SELECT source, total AS total_revenue_ngn,
       round(total - (SELECT total FROM revenue_totals WHERE ord = 1), 2) AS difference_ngn
FROM revenue_totals
