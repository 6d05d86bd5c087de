SELECT salesperson_id, year, month, calculated_achievement_pct, achievement_pct
FROM sales_performance
