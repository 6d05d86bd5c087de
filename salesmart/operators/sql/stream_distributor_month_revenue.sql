, deliveries AS (SELECT DISTINCT * FROM feed_kept_at_close)
SELECT coalesce(distributor_id, 'Unknown') AS distributor_id,
       CAST(year(CAST(transaction_date AS DATE)) AS BIGINT) AS year,
       CAST(month(CAST(transaction_date AS DATE)) AS BIGINT) AS month,
       CAST(sum(CAST(revenue_ngn AS DECIMAL(18,4))) AS DOUBLE) AS revenue_ngn,
       count(*) AS rows,
       count(*) FILTER (WHERE coalesce(lower(transaction_status) = 'returned', false)) AS returns
FROM deliveries GROUP BY ALL
