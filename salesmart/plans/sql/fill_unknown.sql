SELECT transaction_id, coalesce(distributor_id, 'Unknown') AS distributor_id FROM raw_transactions
