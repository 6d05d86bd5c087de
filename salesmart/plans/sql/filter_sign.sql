SELECT * FROM raw_transactions WHERE quantity > 0 AND revenue_ngn >= 0
