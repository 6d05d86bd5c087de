, sales_by_person AS (
    SELECT salesperson_id,
           CAST(year(transaction_date) AS BIGINT) AS year,
           CAST(month(transaction_date) AS BIGINT) AS month,
           CAST(sum(CAST(revenue_ngn AS DECIMAL(18,4))) AS DOUBLE) AS actual_revenue_ngn,
           CAST(sum(quantity) AS BIGINT) AS total_quantity,
           CAST(sum(CAST(gross_profit_ngn AS DECIMAL(18,4))) AS DOUBLE) AS total_gross_profit,
           CAST(count(DISTINCT transaction_id) AS BIGINT) AS total_transactions,
           CAST(count(*) FILTER (WHERE is_returned) AS BIGINT) AS total_returns
    FROM stg_transactions GROUP BY ALL
), sales_performance AS (
    SELECT s.salesperson_id, p.salesperson_name, p.region AS salesperson_region, p.team,
           s.year, s.month, s.actual_revenue_ngn, s.total_quantity, s.total_gross_profit,
           s.total_transactions, s.total_returns, t.target_revenue_ngn,
           t.achievement_pct AS source_achievement_pct,
           CASE WHEN t.target_revenue_ngn > 0
                THEN s.actual_revenue_ngn / t.target_revenue_ngn * 100 END AS calculated_achievement_pct,
           coalesce(CASE WHEN t.target_revenue_ngn <> 0
                         THEN s.actual_revenue_ngn / t.target_revenue_ngn * 100 END,
                    t.achievement_pct) AS achievement_pct,
           CASE WHEN s.total_transactions > 0
                THEN CAST(s.total_returns AS DOUBLE) / s.total_transactions * 100 ELSE 0.0 END AS return_rate_pct,
           CASE WHEN s.total_transactions > 0
                THEN s.actual_revenue_ngn / s.total_transactions ELSE 0.0 END AS avg_order_value_ngn
    FROM sales_by_person s
    LEFT JOIN stg_salespersons p ON s.salesperson_id = p.salesperson_id
    LEFT JOIN stg_monthly_targets t
           ON s.salesperson_id = t.salesperson_id AND s.year = t.year AND s.month = t.month
), sales_by_outlet AS (
    SELECT distributor_id,
           CAST(year(transaction_date) AS BIGINT) AS year,
           CAST(month(transaction_date) AS BIGINT) AS month,
           CAST(sum(CAST(revenue_ngn AS DECIMAL(18,4))) AS DOUBLE) AS total_revenue_ngn,
           CAST(sum(quantity) AS BIGINT) AS total_quantity_sold,
           CAST(sum(CAST(gross_profit_ngn AS DECIMAL(18,4))) AS DOUBLE) AS total_gross_profit,
           CAST(count(DISTINCT transaction_id) AS BIGINT) AS total_transactions,
           CAST(count(*) FILTER (WHERE is_returned) AS BIGINT) AS total_returns
    FROM stg_transactions GROUP BY ALL
), distributor_summary AS (
    SELECT s.distributor_id, d.distributor_name, d.region, d.city, d.outlet_type,
           s.year, s.month, s.total_revenue_ngn, s.total_quantity_sold, s.total_gross_profit,
           s.total_transactions, s.total_returns,
           CASE WHEN s.total_transactions > 0
                THEN CAST(s.total_returns AS DOUBLE) / s.total_transactions * 100 ELSE 0.0 END AS return_rate_pct,
           CASE WHEN s.total_transactions > 0
                THEN s.total_revenue_ngn / s.total_transactions ELSE 0.0 END AS avg_order_value_ngn,
           CASE WHEN s.total_revenue_ngn > 0
                THEN s.total_gross_profit / s.total_revenue_ngn * 100 ELSE 0.0 END AS gross_profit_margin_pct
    FROM sales_by_outlet s
    LEFT JOIN stg_distributors d ON s.distributor_id = d.distributor_id
)
