SELECT * FROM sales_performance
