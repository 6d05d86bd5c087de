-- The transactions merged with the late-delivery feed: per id, the latest
-- delivery's version when all its versions there agree (base rows count as
-- delivered before any feed row).
, merge_candidates AS (
    SELECT transaction_id, product_id, distributor_id, salesperson_id, transaction_date,
           quantity, unit_price_ngn, discount_pct, discount_amount_ngn, revenue_ngn,
           cogs_ngn, gross_profit_ngn, payment_method, delivery_status,
           transaction_status, notes, CAST(NULL AS TIMESTAMP) AS delivered_at
    FROM raw_transactions WHERE transaction_id IS NOT NULL
    UNION ALL
    SELECT transaction_id, product_id, distributor_id, salesperson_id, transaction_date,
           quantity, unit_price_ngn, discount_pct, discount_amount_ngn, revenue_ngn,
           cogs_ngn, gross_profit_ngn, payment_method, delivery_status,
           transaction_status, notes, delivered_at
    FROM raw_transaction_updates WHERE transaction_id IS NOT NULL
), merge_latest AS (
    SELECT DISTINCT * EXCLUDE (latest)
    FROM (SELECT *, max(coalesce(delivered_at, TIMESTAMP '0001-01-01'))
                      OVER (PARTITION BY transaction_id) AS latest
          FROM merge_candidates)
    WHERE coalesce(delivered_at, TIMESTAMP '0001-01-01') = latest
), transactions_merged AS (
    SELECT * EXCLUDE (n)
    FROM (SELECT *, count(*) OVER (PARTITION BY transaction_id) AS n FROM merge_latest)
    WHERE n = 1
)
, feed_staged AS (
    -- Feed rows that staging keeps when judged on their own delivery day.
    SELECT transaction_id, product_id,
           coalesce(distributor_id, 'Unknown') AS distributor_id, salesperson_id,
           CAST(transaction_date AS DATE) AS transaction_date,
           quantity, unit_price_ngn, discount_pct, discount_amount_ngn, revenue_ngn,
           cogs_ngn, gross_profit_ngn, payment_method, delivery_status,
           transaction_status, notes,
           coalesce(lower(transaction_status) = 'returned', false) AS is_returned,
           CASE WHEN revenue_ngn > 0 THEN gross_profit_ngn / revenue_ngn * 100 END AS profit_margin_pct,
           CASE WHEN quantity > 0 THEN revenue_ngn / quantity END AS unit_revenue_ngn,
           delivered_at, batch_id
    FROM raw_transaction_updates
    WHERE transaction_id IS NOT NULL AND product_id IS NOT NULL
      AND salesperson_id IS NOT NULL AND quantity > 0 AND revenue_ngn >= 0
      AND CAST(transaction_date AS DATE) <= CAST(delivered_at AS DATE)
), feed_kept_at_close AS (
    -- Feed rows that staging keeps with the run date 2026-01-31.
    SELECT * FROM raw_transaction_updates
    WHERE transaction_id IS NOT NULL AND product_id IS NOT NULL
      AND salesperson_id IS NOT NULL AND quantity > 0 AND revenue_ngn >= 0
      AND CAST(transaction_date AS DATE) <= DATE '2026-01-31'
)
