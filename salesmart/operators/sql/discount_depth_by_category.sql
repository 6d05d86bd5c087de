, category_years AS (
    SELECT p.category, CAST(year(t.transaction_date) AS BIGINT) AS year,
           sum(CAST(t.revenue_ngn AS DECIMAL(18,4))) AS revenue,
           sum(CAST(t.discount_amount_ngn AS DECIMAL(18,4))) AS discount
    FROM stg_transactions t
    JOIN stg_products p ON t.product_id = p.product_id
    WHERE t.revenue_ngn IS NOT NULL AND t.discount_amount_ngn IS NOT NULL
    GROUP BY ALL
)
SELECT category, year, CAST(revenue AS DOUBLE) AS revenue_ngn,
       CAST(discount AS DOUBLE) AS discount_ngn,
       CASE WHEN revenue + discount <> 0
            THEN CAST(discount AS DOUBLE) / CAST(revenue + discount AS DOUBLE) * 100 END
         AS discount_share_pct
FROM category_years
