SELECT * FROM stg_monthly_targets
