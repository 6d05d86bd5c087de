SELECT record_id,
       coalesce(achievement_pct,
                CASE WHEN target_revenue_ngn > 0
                     THEN actual_revenue_ngn / target_revenue_ngn * 100 END) AS achievement_pct
FROM raw_monthly_targets
