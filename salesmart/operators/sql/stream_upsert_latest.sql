, feed_latest AS (
    SELECT DISTINCT * EXCLUDE (latest)
    FROM (SELECT *, max(delivered_at) OVER (PARTITION BY transaction_id) AS latest
          FROM raw_transaction_updates WHERE transaction_id IS NOT NULL)
    WHERE delivered_at = latest
)
SELECT * EXCLUDE (n)
FROM (SELECT *, count(*) OVER (PARTITION BY transaction_id) AS n FROM feed_latest)
WHERE n = 1
