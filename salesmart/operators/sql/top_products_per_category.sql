, product_totals AS (
    SELECT p.category, t.product_id, sum(CAST(t.revenue_ngn AS DECIMAL(18,4))) AS revenue
    FROM stg_transactions t
    JOIN stg_products p ON t.product_id = p.product_id
    JOIN stg_date d ON t.transaction_date = d.date_key
    WHERE d.year = 2025
    GROUP BY p.category, t.product_id
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY category ORDER BY revenue DESC, product_id ASC) AS rank
    FROM product_totals
)
SELECT category, rank, product_id, CAST(revenue AS DOUBLE) AS total_revenue
FROM ranked WHERE rank <= 3
