SELECT distributor_id, CAST(sum(CAST(revenue_ngn AS DECIMAL(18,4))) AS DOUBLE) AS revenue_ngn
FROM stg_transactions GROUP BY distributor_id
ORDER BY revenue_ngn DESC, distributor_id ASC
LIMIT 5
