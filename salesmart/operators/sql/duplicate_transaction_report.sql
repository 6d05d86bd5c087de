, repeated_ids AS (
    SELECT transaction_id, count(*) AS n_rows
    FROM stg_transactions GROUP BY transaction_id HAVING count(*) >= 2
), id_versions AS (
    SELECT transaction_id, count(*) AS n_versions,
           max(CAST(revenue_ngn AS DECIMAL(18,4))) AS revenue
    FROM (SELECT DISTINCT * FROM stg_transactions
          WHERE transaction_id IN (SELECT transaction_id FROM repeated_ids))
    GROUP BY transaction_id
)
SELECT r.transaction_id, r.n_rows, v.n_versions, v.n_versions = 1 AS is_exact_repeat,
       CASE WHEN v.n_versions = 1 THEN CAST(v.revenue * (r.n_rows - 1) AS DOUBLE) END
         AS repeated_revenue_ngn
FROM repeated_ids r JOIN id_versions v ON r.transaction_id = v.transaction_id
