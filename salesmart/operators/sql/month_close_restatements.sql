, closes AS (
    SELECT CAST(m + INTERVAL 1 MONTH - INTERVAL 1 DAY AS DATE) AS close_date
    FROM generate_series(DATE '2024-01-01', DATE '2025-12-01', INTERVAL 1 MONTH) g(m)
), known AS (
    -- Distinct latest versions of each id at each close.
    SELECT DISTINCT * EXCLUDE (newest)
    FROM (SELECT c.close_date, m.* EXCLUDE (delivered_at),
                 coalesce(m.delivered_at, TIMESTAMP '0001-01-01') AS stamp,
                 max(coalesce(m.delivered_at, TIMESTAMP '0001-01-01'))
                     OVER (PARTITION BY c.close_date, m.transaction_id) AS newest
          FROM merge_candidates m
          JOIN closes c ON m.delivered_at IS NULL OR CAST(m.delivered_at AS DATE) <= c.close_date)
    WHERE stamp = newest
), settled AS (
    SELECT * FROM known QUALIFY count(*) OVER (PARTITION BY close_date, transaction_id) = 1
), totals AS (
    SELECT close_date, year(transaction_date) AS year, month(transaction_date) AS month, count(*) AS transactions,
           CAST(sum(CAST(revenue_ngn AS DECIMAL(18,4))) AS DOUBLE) AS revenue_ngn
    FROM settled
    WHERE product_id IS NOT NULL AND salesperson_id IS NOT NULL AND quantity > 0 AND revenue_ngn >= 0
      AND CAST(transaction_date AS DATE) <= close_date
    GROUP BY ALL
)
SELECT t.*, b.revenue_ngn AS previous_revenue_ngn
FROM totals t
LEFT JOIN totals b ON b.year = t.year AND b.month = t.month
  AND b.close_date = CAST(date_trunc('month', t.close_date) - INTERVAL 1 DAY AS DATE)
