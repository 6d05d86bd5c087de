, latest AS (
    SELECT 'raw_transactions' AS source_table,
           max(CAST(transaction_date AS DATE))
             FILTER (WHERE CAST(transaction_date AS DATE) <= DATE '2025-12-31') AS latest_date
    FROM raw_transactions
    UNION ALL
    SELECT 'raw_transaction_updates',
           max(CAST(delivered_at AS DATE))
             FILTER (WHERE CAST(delivered_at AS DATE) <= DATE '2025-12-31')
    FROM raw_transaction_updates
)
SELECT source_table, latest_date,
       CAST(DATE '2025-12-31' - latest_date AS BIGINT) AS lag_days,
       coalesce(DATE '2025-12-31' - latest_date <= 7, false) AS is_fresh
FROM latest
