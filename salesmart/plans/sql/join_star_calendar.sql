SELECT t.transaction_id, p.product_name, d.year, d.month, t.revenue_ngn
FROM stg_transactions t
JOIN stg_products p ON t.product_id = p.product_id
JOIN stg_date d ON t.transaction_date = d.date_key
