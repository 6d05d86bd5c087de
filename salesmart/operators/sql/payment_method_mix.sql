, method_months AS (
    SELECT CAST(year(transaction_date) AS BIGINT) AS year,
           CAST(month(transaction_date) AS BIGINT) AS month,
           payment_method,
           sum(CAST(revenue_ngn AS DECIMAL(18,4))) AS revenue
    FROM stg_transactions GROUP BY ALL
), with_total AS (
    SELECT *, CAST(sum(revenue) OVER (PARTITION BY year, month) AS DOUBLE) AS total
    FROM method_months
)
SELECT year, month, payment_method, CAST(revenue AS DOUBLE) AS revenue_ngn,
       CASE WHEN total <> 0 THEN CAST(revenue AS DOUBLE) / total * 100 END AS share_pct
FROM with_total
