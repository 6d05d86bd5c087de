SELECT distributor_id, count(*) AS total_trans FROM stg_transactions GROUP BY distributor_id
