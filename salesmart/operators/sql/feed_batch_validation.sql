, verdicts AS (
    SELECT batch_id,
           coalesce(transaction_id IS NOT NULL AND product_id IS NOT NULL
                    AND salesperson_id IS NOT NULL AND quantity > 0 AND revenue_ngn >= 0
                    AND CAST(transaction_date AS DATE) <= CAST(delivered_at AS DATE), false) AS kept
    FROM raw_transaction_updates
), batch_counts AS (
    SELECT batch_id, count(*) AS rows, count(*) FILTER (WHERE kept) AS kept_rows
    FROM verdicts GROUP BY batch_id
)
SELECT batch_id, rows, kept_rows, rows - kept_rows AS rejected_rows,
       CAST(rows - kept_rows AS DOUBLE) / rows * 100 AS reject_pct,
       CASE WHEN CAST(rows - kept_rows AS DOUBLE) / rows * 100 <= 5 THEN 'ok' ELSE 'rejected' END AS status
FROM batch_counts
