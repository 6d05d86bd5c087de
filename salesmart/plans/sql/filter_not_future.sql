SELECT * FROM raw_distributors WHERE CAST(onboarding_date AS DATE) <= DATE '2025-12-31'
