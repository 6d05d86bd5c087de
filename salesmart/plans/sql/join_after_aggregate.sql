, outlet_rows AS (SELECT distributor_id, count(*) AS total_trans FROM stg_transactions GROUP BY distributor_id)
SELECT o.distributor_id, d.distributor_name, o.total_trans
FROM outlet_rows o JOIN stg_distributors d ON o.distributor_id = d.distributor_id
