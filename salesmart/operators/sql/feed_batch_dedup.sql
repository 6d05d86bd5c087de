, delivery_copies AS (
    SELECT batch_id, count(*) AS copies
    FROM raw_transaction_updates
    GROUP BY transaction_id, product_id, distributor_id, salesperson_id, transaction_date,
             quantity, unit_price_ngn, discount_pct, discount_amount_ngn, revenue_ngn,
             cogs_ngn, gross_profit_ngn, payment_method, delivery_status,
             transaction_status, notes, delivered_at, batch_id
)
SELECT batch_id, sum(copies) AS rows_received, count(*) AS distinct_rows,
       sum(copies - 1) AS redelivered_rows
FROM delivery_copies GROUP BY batch_id
