SELECT transaction_id, unit_revenue_ngn FROM stg_transactions
