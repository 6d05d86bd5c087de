SELECT region, category, team, sale_month,
       CAST(sum(CAST(revenue_ngn AS DECIMAL(18,4))) AS DOUBLE) AS revenue_ngn,
       sum(quantity) AS quantity,
       count(DISTINCT transaction_id) AS transactions,
       count(*) FILTER (WHERE is_returned) AS returns
FROM (SELECT t.*, CAST(date_trunc('month', transaction_date) AS DATE) AS sale_month,
             coalesce(d.region, 'Unknown') AS region, coalesce(p.category, 'Unknown') AS category,
             coalesce(s.team, 'Unknown') AS team
      FROM stg_transactions t
      LEFT JOIN (SELECT distributor_id, min(region) AS region FROM stg_distributors GROUP BY 1) d USING (distributor_id)
      LEFT JOIN (SELECT product_id, min(category) AS category FROM stg_products GROUP BY 1) p USING (product_id)
      LEFT JOIN (SELECT salesperson_id, min(team) AS team FROM stg_salespersons GROUP BY 1) s USING (salesperson_id))
GROUP BY CUBE (region, category, team, sale_month)
