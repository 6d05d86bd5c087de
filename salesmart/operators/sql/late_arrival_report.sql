, feed_lags AS (
    SELECT CAST(year(transaction_date) AS BIGINT) AS year,
           CAST(month(transaction_date) AS BIGINT) AS month,
           CAST(CAST(delivered_at AS DATE) - CAST(transaction_date AS DATE) AS BIGINT) AS lag_days,
           revenue_ngn
    FROM raw_transaction_updates WHERE transaction_date IS NOT NULL
)
SELECT year, month, count(*) AS feed_rows,
       count(*) FILTER (WHERE lag_days > 7) AS late_rows,
       max(lag_days) AS max_lag_days,
       CAST(coalesce(sum(CAST(revenue_ngn AS DECIMAL(18,4))) FILTER (WHERE lag_days > 7), 0) AS DOUBLE)
         AS late_revenue_ngn
FROM feed_lags GROUP BY year, month
