, sale_days AS (
    SELECT CAST(transaction_date AS DATE) AS sale_date, revenue_ngn,
           delivered_at < CAST(CAST(transaction_date AS DATE) + 8 AS TIMESTAMP) AS on_time
    FROM feed_kept_at_close
)
SELECT sale_date,
       CAST(coalesce(sum(CAST(revenue_ngn AS DECIMAL(18,4))) FILTER (WHERE on_time), 0) AS DOUBLE)
         AS revenue_ngn,
       count(*) FILTER (WHERE on_time) AS rows,
       count(*) FILTER (WHERE NOT on_time) AS late_rows
FROM sale_days GROUP BY sale_date
