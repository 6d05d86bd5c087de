, merged_staged AS (
    SELECT transaction_id, coalesce(distributor_id, 'Unknown') AS distributor_id,
           CAST(transaction_date AS DATE) AS transaction_date, quantity, revenue_ngn,
           gross_profit_ngn,
           coalesce(lower(transaction_status) = 'returned', false) AS is_returned
    FROM transactions_merged
    WHERE transaction_id IS NOT NULL AND product_id IS NOT NULL
      AND salesperson_id IS NOT NULL AND quantity > 0 AND revenue_ngn >= 0
      AND CAST(transaction_date AS DATE) <= DATE '2025-12-31'
), merged_by_outlet AS (
    SELECT distributor_id,
           CAST(year(transaction_date) AS BIGINT) AS year,
           CAST(month(transaction_date) AS BIGINT) AS month,
           CAST(sum(CAST(revenue_ngn AS DECIMAL(18,4))) AS DOUBLE) AS total_revenue_ngn,
           CAST(sum(quantity) AS BIGINT) AS total_quantity_sold,
           CAST(sum(CAST(gross_profit_ngn AS DECIMAL(18,4))) AS DOUBLE) AS total_gross_profit,
           CAST(count(DISTINCT transaction_id) AS BIGINT) AS total_transactions,
           CAST(count(*) FILTER (WHERE is_returned) AS BIGINT) AS total_returns
    FROM merged_staged GROUP BY ALL
)
SELECT s.distributor_id, d.distributor_name, d.region, d.city, d.outlet_type,
       s.year, s.month, s.total_revenue_ngn, s.total_quantity_sold, s.total_gross_profit,
       s.total_transactions, s.total_returns,
       CASE WHEN s.total_transactions > 0
            THEN CAST(s.total_returns AS DOUBLE) / s.total_transactions * 100 ELSE 0.0 END AS return_rate_pct,
       CASE WHEN s.total_transactions > 0
            THEN s.total_revenue_ngn / s.total_transactions ELSE 0.0 END AS avg_order_value_ngn,
       CASE WHEN s.total_revenue_ngn > 0
            THEN s.total_gross_profit / s.total_revenue_ngn * 100 ELSE 0.0 END AS gross_profit_margin_pct
FROM merged_by_outlet s
LEFT JOIN stg_distributors d ON s.distributor_id = d.distributor_id
ORDER BY s.year DESC, s.month DESC, s.total_revenue_ngn DESC
