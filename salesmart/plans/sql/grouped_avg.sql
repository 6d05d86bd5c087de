SELECT salesperson_id,
       fsum(achievement_pct) / count(achievement_pct)
         AS avg_achievement_pct
FROM stg_monthly_targets GROUP BY salesperson_id
