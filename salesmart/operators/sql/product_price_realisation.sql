, product_months AS (
    SELECT product_id, CAST(year(transaction_date) AS BIGINT) AS year,
           CAST(month(transaction_date) AS BIGINT) AS month,
           CAST(sum(quantity) AS BIGINT) AS quantity,
           CAST(sum(CAST(revenue_ngn AS DECIMAL(18,4))) AS DOUBLE) AS revenue_ngn
    FROM stg_transactions GROUP BY ALL
), catalogue AS (
    SELECT product_id, min(unit_price_ngn) AS unit_price_ngn FROM stg_products
    WHERE product_id IS NOT NULL GROUP BY product_id
), priced AS (
    SELECT m.product_id, m.year, m.month, m.quantity, m.revenue_ngn,
           CASE WHEN m.quantity > 0 THEN m.revenue_ngn / m.quantity END AS booked_unit_price_ngn,
           c.unit_price_ngn AS catalogue_unit_price_ngn
    FROM product_months m JOIN catalogue c ON m.product_id = c.product_id
)
SELECT *, CASE WHEN catalogue_unit_price_ngn > 0
               THEN booked_unit_price_ngn / catalogue_unit_price_ngn * 100 END AS realisation_pct
FROM priced
