SELECT * FROM transactions_merged
