SELECT transaction_id, CAST(transaction_date AS DATE) AS transaction_date FROM raw_transactions
