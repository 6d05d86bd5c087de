-- Declared columns of the six raw sheets (name, type, whether a date column),
-- compared with the columns the tables actually have.
, declared(table_name, column_name, data_type, is_date) AS (
    VALUES
    ('raw_transactions', 'transaction_id', 'VARCHAR', false),
    ('raw_transactions', 'product_id', 'VARCHAR', false),
    ('raw_transactions', 'distributor_id', 'VARCHAR', false),
    ('raw_transactions', 'salesperson_id', 'VARCHAR', false),
    ('raw_transactions', 'transaction_date', 'TIMESTAMP', true),
    ('raw_transactions', 'quantity', 'BIGINT', false),
    ('raw_transactions', 'unit_price_ngn', 'DOUBLE', false),
    ('raw_transactions', 'discount_pct', 'DOUBLE', false),
    ('raw_transactions', 'discount_amount_ngn', 'DOUBLE', false),
    ('raw_transactions', 'revenue_ngn', 'DOUBLE', false),
    ('raw_transactions', 'cogs_ngn', 'DOUBLE', false),
    ('raw_transactions', 'gross_profit_ngn', 'DOUBLE', false),
    ('raw_transactions', 'payment_method', 'VARCHAR', false),
    ('raw_transactions', 'delivery_status', 'VARCHAR', false),
    ('raw_transactions', 'transaction_status', 'VARCHAR', false),
    ('raw_transactions', 'notes', 'VARCHAR', false),
    ('raw_products', 'product_id', 'VARCHAR', false),
    ('raw_products', 'product_name', 'VARCHAR', false),
    ('raw_products', 'category', 'VARCHAR', false),
    ('raw_products', 'unit_price_ngn', 'DOUBLE', false),
    ('raw_products', 'unit_cost_ngn', 'DOUBLE', false),
    ('raw_products', 'pack_size', 'BIGINT', false),
    ('raw_products', 'is_active', 'BOOLEAN', false),
    ('raw_distributors', 'distributor_id', 'VARCHAR', false),
    ('raw_distributors', 'distributor_name', 'VARCHAR', false),
    ('raw_distributors', 'region', 'VARCHAR', false),
    ('raw_distributors', 'city', 'VARCHAR', false),
    ('raw_distributors', 'outlet_type', 'VARCHAR', false),
    ('raw_distributors', 'onboarding_date', 'DATE', true),
    ('raw_distributors', 'is_active', 'BOOLEAN', false),
    ('raw_salespersons', 'salesperson_id', 'VARCHAR', false),
    ('raw_salespersons', 'salesperson_name', 'VARCHAR', false),
    ('raw_salespersons', 'region', 'VARCHAR', false),
    ('raw_salespersons', 'team', 'VARCHAR', false),
    ('raw_salespersons', 'hire_date', 'DATE', true),
    ('raw_salespersons', 'monthly_target_ngn', 'DOUBLE', false),
    ('raw_monthly_targets', 'record_id', 'VARCHAR', false),
    ('raw_monthly_targets', 'salesperson_id', 'VARCHAR', false),
    ('raw_monthly_targets', 'year', 'BIGINT', false),
    ('raw_monthly_targets', 'month', 'BIGINT', false),
    ('raw_monthly_targets', 'region', 'VARCHAR', false),
    ('raw_monthly_targets', 'target_revenue_ngn', 'DOUBLE', false),
    ('raw_monthly_targets', 'actual_revenue_ngn', 'DOUBLE', false),
    ('raw_monthly_targets', 'achievement_pct', 'DOUBLE', false),
    ('raw_date_table', 'date', 'TIMESTAMP', true),
    ('raw_date_table', 'year', 'BIGINT', false),
    ('raw_date_table', 'quarter', 'BIGINT', false),
    ('raw_date_table', 'month', 'BIGINT', false),
    ('raw_date_table', 'month_name', 'VARCHAR', false),
    ('raw_date_table', 'week', 'BIGINT', false),
    ('raw_date_table', 'day_of_week', 'VARCHAR', false),
    ('raw_date_table', 'is_weekend', 'BOOLEAN', false),
    ('raw_date_table', 'is_month_end', 'BOOLEAN', false)
), present AS (
    SELECT table_name,
           replace(replace(replace(lower(trim(column_name)), ' ', '_'), '(', ''), ')', '') AS column_name,
           data_type
    FROM information_schema.columns
    WHERE table_name IN (SELECT DISTINCT table_name FROM declared)
)
SELECT coalesce(d.table_name, p.table_name) AS table_name,
       coalesce(d.column_name, p.column_name) AS column_name,
       CASE WHEN p.column_name IS NULL THEN 'missing'
            WHEN d.column_name IS NULL THEN 'extra'
            WHEN d.is_date AND p.data_type IN ('DATE', 'TIMESTAMP', 'TIMESTAMP WITH TIME ZONE', 'VARCHAR') THEN 'ok'
            WHEN p.data_type = d.data_type THEN 'ok'
            ELSE 'type' END AS status
FROM declared d
FULL JOIN present p ON d.table_name = p.table_name AND d.column_name = p.column_name
