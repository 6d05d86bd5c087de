SELECT product_id, count(*) AS rows,
       count(*) FILTER (WHERE is_returned) AS returned_rows,
       CAST(count(*) FILTER (WHERE is_returned) AS DOUBLE) / count(*) * 100 AS return_rate_pct,
       coalesce(CAST(sum(CAST(revenue_ngn AS DECIMAL(18,4))) FILTER (WHERE is_returned) AS DOUBLE), 0.0)
         AS returned_revenue_ngn
FROM stg_transactions
GROUP BY product_id
