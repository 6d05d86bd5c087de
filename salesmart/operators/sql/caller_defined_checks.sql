SELECT *, failures = 0 AS passed
FROM (SELECT 'raw_transaction_updates' AS table_name, 'transaction_id' AS column_name, 'unique' AS check_name,
             (SELECT count(*) FROM (SELECT transaction_id FROM raw_transaction_updates
                                    WHERE transaction_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1)) AS failures
      UNION ALL SELECT 'raw_transaction_updates', 'batch_id', 'not_null',
             (SELECT count(*) FROM raw_transaction_updates WHERE batch_id IS NULL)
      UNION ALL SELECT 'raw_distributors', 'outlet_type', 'not_null',
             (SELECT count(*) FROM raw_distributors WHERE outlet_type IS NULL)
      UNION ALL SELECT 'raw_transactions', 'payment_method', 'accepted_values',
             (SELECT count(DISTINCT payment_method) FROM raw_transactions
              WHERE payment_method NOT IN ('Cash', 'Transfer', 'Credit', 'POS'))
      UNION ALL SELECT 'raw_monthly_targets', 'month', 'accepted_values',
             (SELECT count(DISTINCT month) FROM raw_monthly_targets WHERE month NOT BETWEEN 1 AND 12)
      UNION ALL SELECT 'raw_transaction_updates', 'product_id', 'relationships',
             (SELECT count(*) FROM raw_transaction_updates u WHERE product_id IS NOT NULL
              AND NOT EXISTS (SELECT 1 FROM raw_products p WHERE p.product_id = u.product_id))
      UNION ALL SELECT 'raw_transaction_updates', 'distributor_id', 'relationships',
             (SELECT count(*) FROM raw_transaction_updates u WHERE distributor_id IS NOT NULL
              AND NOT EXISTS (SELECT 1 FROM raw_distributors d WHERE d.distributor_id = u.distributor_id)))
