-- Generated from the declared data-quality rules; one branch per rule.
SELECT 'stg_transactions' AS model, 'product_id' AS column_name, CAST(product_id AS VARCHAR) AS value, 'stg_products' AS parent_model
FROM stg_transactions WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM stg_products WHERE product_id IS NOT NULL)
UNION ALL
SELECT 'stg_transactions' AS model, 'salesperson_id' AS column_name, CAST(salesperson_id AS VARCHAR) AS value, 'stg_salespersons' AS parent_model
FROM stg_transactions WHERE salesperson_id IS NOT NULL AND salesperson_id NOT IN (SELECT salesperson_id FROM stg_salespersons WHERE salesperson_id IS NOT NULL)
UNION ALL
SELECT 'stg_monthly_targets' AS model, 'salesperson_id' AS column_name, CAST(salesperson_id AS VARCHAR) AS value, 'stg_salespersons' AS parent_model
FROM stg_monthly_targets WHERE salesperson_id IS NOT NULL AND salesperson_id NOT IN (SELECT salesperson_id FROM stg_salespersons WHERE salesperson_id IS NOT NULL)
