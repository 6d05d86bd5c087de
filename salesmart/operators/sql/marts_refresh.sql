SELECT 'sales_performance_mart' AS table_name, count(*) AS row_count FROM sales_performance
UNION ALL SELECT 'distributor_summary_mart', count(*) FROM distributor_summary
