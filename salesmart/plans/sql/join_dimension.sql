SELECT t.transaction_id, t.product_id, p.product_name, t.revenue_ngn
FROM stg_transactions t JOIN stg_products p ON t.product_id = p.product_id
