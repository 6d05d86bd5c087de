SELECT s.salesperson_name,
       fsum(t.achievement_pct) / count(t.achievement_pct)
         AS avg_achievement_pct
FROM stg_monthly_targets t
JOIN stg_salespersons s ON t.salesperson_id = s.salesperson_id
GROUP BY s.salesperson_name
ORDER BY avg_achievement_pct DESC NULLS LAST, s.salesperson_name ASC
