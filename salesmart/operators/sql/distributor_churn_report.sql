, outlet_months AS (
    SELECT distributor_id,
           CAST(year(transaction_date) AS BIGINT) * 12 + CAST(month(transaction_date) AS BIGINT) - 1 AS idx,
           sum(CAST(revenue_ngn AS DECIMAL(18,4))) AS revenue
    FROM stg_transactions WHERE distributor_id <> 'Unknown' GROUP BY ALL
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY distributor_id ORDER BY idx DESC) AS recent
    FROM outlet_months
), summary AS (
    SELECT distributor_id, count(*) AS active_months, min(idx) AS first_idx, max(idx) AS last_idx,
           sum(revenue) FILTER (WHERE recent <= 3) AS last3,
           count(*) FILTER (WHERE recent <= 3) AS n3
    FROM ranked GROUP BY distributor_id
)
SELECT distributor_id, active_months,
       CAST(floor(first_idx / 12) AS BIGINT) AS first_year, CAST(first_idx % 12 + 1 AS BIGINT) AS first_month,
       CAST(floor(last_idx / 12) AS BIGINT) AS last_year, CAST(last_idx % 12 + 1 AS BIGINT) AS last_month,
       CAST((2025 * 12 + 12 - 1) - last_idx AS BIGINT) AS quiet_months,
       CAST(last3 AS DOUBLE) / n3 AS lost_run_rate_ngn
FROM summary
WHERE active_months >= 3 AND (2025 * 12 + 12 - 1) - last_idx >= 2
