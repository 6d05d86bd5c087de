, outlet_months AS (
    SELECT distributor_id,
           CAST(year(transaction_date) AS BIGINT) AS year,
           CAST(month(transaction_date) AS BIGINT) AS month,
           CAST(year(transaction_date) AS BIGINT) * 12 + CAST(month(transaction_date) AS BIGINT) - 1 AS idx,
           sum(CAST(revenue_ngn AS DECIMAL(18,4))) AS revenue,
           coalesce(sum(CAST(revenue_ngn AS DECIMAL(18,4))) FILTER (WHERE payment_method = 'Credit'), 0) AS credit
    FROM stg_transactions GROUP BY ALL
), with_trailing AS (
    SELECT c.distributor_id, c.year, c.month,
           CAST(c.revenue AS DOUBLE) AS revenue_ngn,
           CAST(c.credit AS DOUBLE) AS credit_revenue_ngn,
           CAST(coalesce((SELECT sum(p.credit) FROM outlet_months p
                          WHERE p.distributor_id = c.distributor_id
                            AND p.idx BETWEEN c.idx - 3 AND c.idx - 1), 0) AS DOUBLE) / 3
             AS trailing_avg_ngn
    FROM outlet_months c
)
SELECT *,
       CASE WHEN revenue_ngn > 0 THEN credit_revenue_ngn / revenue_ngn * 100 END AS credit_share_pct,
       CASE WHEN trailing_avg_ngn > 0 THEN credit_revenue_ngn / trailing_avg_ngn END AS exposure_ratio
FROM with_trailing
