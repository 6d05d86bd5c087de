SELECT salesperson_id, day, revenue_to_date_ngn, month_target_ngn, prorated_target_ngn,
       CASE WHEN prorated_target_ngn <> 0 THEN revenue_to_date_ngn / prorated_target_ngn * 100 END AS pacing_pct
FROM (SELECT p.salesperson_id, d.day, q.month_target_ngn,
             coalesce((SELECT CAST(sum(CAST(revenue_ngn AS DECIMAL(18,4))) AS DOUBLE) FROM stg_transactions t
                       WHERE t.salesperson_id = p.salesperson_id
                         AND t.transaction_date BETWEEN DATE '2025-12-01' AND d.day), 0) AS revenue_to_date_ngn,
             q.month_target_ngn * d.elapsed / nullif(d.selling, 0) AS prorated_target_ngn
      FROM (SELECT salesperson_id FROM stg_transactions
            WHERE transaction_date BETWEEN DATE '2025-12-01' AND DATE '2025-12-31'
            UNION SELECT salesperson_id FROM stg_monthly_targets WHERE year = 2025 AND month = 12) p
      CROSS JOIN (SELECT CAST(g.day AS DATE) AS day,
                         count(DISTINCT date_key) FILTER (WHERE date_key <= CAST(g.day AS DATE)) AS elapsed,
                         count(DISTINCT date_key) AS selling
                  FROM generate_series(DATE '2025-12-01', DATE '2025-12-31', INTERVAL 1 DAY) g(day)
                  LEFT JOIN stg_date ON NOT is_weekend AND date_key BETWEEN DATE '2025-12-01' AND DATE '2025-12-31'
                  GROUP BY 1, g.day) d
      LEFT JOIN (SELECT salesperson_id, CAST(sum(CAST(target_revenue_ngn AS DECIMAL(18,4))) AS DOUBLE) AS month_target_ngn
                 FROM stg_monthly_targets WHERE year = 2025 AND month = 12 GROUP BY 1) q USING (salesperson_id))
