SELECT salesperson_id, salesperson_name, year, month, target_revenue_ngn,
       actual_revenue_ngn, achievement_pct, target_revenue_ngn - actual_revenue_ngn AS gap_ngn
FROM sales_performance
WHERE target_revenue_ngn IS NOT NULL AND achievement_pct < 100
