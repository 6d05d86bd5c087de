-- Staged tables as common table expressions over the raw tables (DuckDB).
-- Run date 2025-12-31; NULL fails every comparison, so it drops the row.
WITH stg_transactions AS (
    SELECT transaction_id, product_id,
           coalesce(distributor_id, 'Unknown') AS distributor_id,
           salesperson_id,
           CAST(transaction_date AS DATE) AS transaction_date,
           quantity, unit_price_ngn, discount_pct, discount_amount_ngn, revenue_ngn,
           cogs_ngn, gross_profit_ngn, payment_method, delivery_status,
           transaction_status, notes,
           coalesce(lower(transaction_status) = 'returned', false) AS is_returned,
           CASE WHEN revenue_ngn > 0 THEN gross_profit_ngn / revenue_ngn * 100 END AS profit_margin_pct,
           CASE WHEN quantity > 0 THEN revenue_ngn / quantity END AS unit_revenue_ngn
    FROM raw_transactions
    WHERE transaction_id IS NOT NULL AND product_id IS NOT NULL
      AND salesperson_id IS NOT NULL AND quantity > 0 AND revenue_ngn >= 0
      AND CAST(transaction_date AS DATE) <= DATE '2025-12-31'
), stg_products AS (
    SELECT product_id, coalesce(product_name, 'Unknown') AS product_name,
           coalesce(category, 'Unknown') AS category,
           unit_price_ngn, unit_cost_ngn, pack_size, is_active
    FROM raw_products
    WHERE product_id IS NOT NULL AND unit_price_ngn >= 0 AND unit_cost_ngn >= 0
), stg_distributors AS (
    SELECT distributor_id, coalesce(distributor_name, 'Unknown') AS distributor_name,
           coalesce(region, 'Unknown') AS region, coalesce(city, 'Unknown') AS city,
           coalesce(outlet_type, 'Unknown') AS outlet_type,
           CAST(onboarding_date AS DATE) AS onboarding_date, is_active
    FROM raw_distributors
    WHERE distributor_id IS NOT NULL AND CAST(onboarding_date AS DATE) <= DATE '2025-12-31'
), stg_salespersons AS (
    SELECT salesperson_id, coalesce(salesperson_name, 'Unknown') AS salesperson_name,
           coalesce(region, 'Unknown') AS region, coalesce(team, 'Unknown') AS team,
           CAST(hire_date AS DATE) AS hire_date, monthly_target_ngn
    FROM raw_salespersons
    WHERE salesperson_id IS NOT NULL AND CAST(hire_date AS DATE) <= DATE '2025-12-31'
      AND monthly_target_ngn >= 0
), stg_monthly_targets AS (
    SELECT record_id, salesperson_id, year, month, region, target_revenue_ngn,
           actual_revenue_ngn,
           coalesce(achievement_pct,
                    CASE WHEN target_revenue_ngn > 0
                         THEN actual_revenue_ngn / target_revenue_ngn * 100 END) AS achievement_pct
    FROM raw_monthly_targets
    WHERE record_id IS NOT NULL AND salesperson_id IS NOT NULL
      AND target_revenue_ngn > 0 AND actual_revenue_ngn >= 0
), stg_date AS (
    SELECT CAST("date" AS DATE) AS date_key, year, quarter, month, month_name, week,
           day_of_week, is_weekend, is_month_end
    FROM raw_date_table
    WHERE "date" IS NOT NULL AND year IS NOT NULL AND quarter BETWEEN 1 AND 4
      AND month BETWEEN 1 AND 12 AND week BETWEEN 1 AND 53
)
