, sales AS (
    SELECT salesperson_id, CAST(year(transaction_date) AS BIGINT) AS year,
           CAST(month(transaction_date) AS BIGINT) AS month,
           sum(CAST(revenue_ngn AS DECIMAL(18,4))) AS revenue
    FROM stg_transactions GROUP BY ALL
), goals AS (
    SELECT salesperson_id, year, month, sum(CAST(target_revenue_ngn AS DECIMAL(18,4))) AS target
    FROM stg_monthly_targets
    WHERE year IS NOT NULL AND month BETWEEN 1 AND 12 GROUP BY ALL
), months AS (
    SELECT salesperson_id, year, month FROM sales
    UNION SELECT salesperson_id, year, month FROM goals
), ytd AS (
    SELECT m.salesperson_id, m.year, m.month,
           CAST(coalesce((SELECT sum(s.revenue) FROM sales s
                          WHERE s.salesperson_id = m.salesperson_id AND s.year = m.year
                            AND s.month <= m.month), 0) AS DOUBLE) AS ytd_revenue_ngn,
           CAST(coalesce((SELECT sum(g.target) FROM goals g
                          WHERE g.salesperson_id = m.salesperson_id AND g.year = m.year
                            AND g.month <= m.month), 0) AS DOUBLE) AS ytd_target_ngn
    FROM months m
)
SELECT *, CASE WHEN ytd_target_ngn <> 0 THEN ytd_revenue_ngn / ytd_target_ngn * 100 END
            AS ytd_achievement_pct
FROM ytd
