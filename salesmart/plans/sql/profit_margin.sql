SELECT transaction_id, profit_margin_pct FROM stg_transactions
