, outlet_returns AS (
    SELECT distributor_id, count(*) AS n_rows,
           count(*) FILTER (WHERE is_returned) AS n_returned
    FROM stg_transactions GROUP BY distributor_id
)
SELECT d.distributor_name,
       CAST(o.n_returned AS DOUBLE) / o.n_rows * 100 AS return_rate_pct
FROM outlet_returns o
JOIN stg_distributors d ON o.distributor_id = d.distributor_id
ORDER BY return_rate_pct DESC, o.distributor_id ASC, d.distributor_name ASC
LIMIT 1
