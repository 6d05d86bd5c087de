, last_sale AS (
    SELECT distributor_id, max(transaction_date) AS last_sale_date
    FROM stg_transactions GROUP BY distributor_id
)
SELECT d.distributor_id, l.last_sale_date,
       CAST(DATE '2025-12-31' - l.last_sale_date AS BIGINT) AS days_since_last_sale,
       l.last_sale_date IS NULL OR DATE '2025-12-31' - l.last_sale_date > 90 AS is_dormant
FROM (SELECT DISTINCT distributor_id FROM stg_distributors) d
LEFT JOIN last_sale l ON l.distributor_id = d.distributor_id
