SELECT transaction_id, transaction_status,
       coalesce(lower(transaction_status) = 'returned', false) AS is_returned
FROM raw_transactions
