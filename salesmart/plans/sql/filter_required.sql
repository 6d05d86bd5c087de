SELECT * FROM raw_transactions
WHERE transaction_id IS NOT NULL AND product_id IS NOT NULL AND salesperson_id IS NOT NULL
