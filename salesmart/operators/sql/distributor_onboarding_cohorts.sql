, outlet_months AS (
    SELECT distributor_id, CAST(year(transaction_date) AS BIGINT) AS year,
           CAST(month(transaction_date) AS BIGINT) AS month,
           sum(CAST(revenue_ngn AS DECIMAL(18,4))) AS revenue
    FROM stg_transactions GROUP BY ALL
), outlets AS (
    SELECT distributor_id, min(onboarding_date) AS onboarding_date
    FROM stg_distributors WHERE distributor_id IS NOT NULL GROUP BY distributor_id
)
SELECT CAST(year(o.onboarding_date) AS VARCHAR) || '-Q' || CAST(quarter(o.onboarding_date) AS VARCHAR)
         AS cohort_quarter,
       CAST(m.year * 12 + m.month - 1 - (year(o.onboarding_date) * 12 + month(o.onboarding_date) - 1) AS BIGINT)
         AS months_since_onboarding,
       count(*) AS active_distributors,
       CAST(sum(m.revenue) AS DOUBLE) AS revenue_ngn
FROM outlet_months m JOIN outlets o ON m.distributor_id = o.distributor_id
GROUP BY ALL
