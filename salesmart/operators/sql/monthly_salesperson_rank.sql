, person_months AS (
    SELECT CAST(year(transaction_date) AS BIGINT) AS year,
           CAST(month(transaction_date) AS BIGINT) AS month,
           salesperson_id,
           sum(CAST(revenue_ngn AS DECIMAL(18,4))) AS revenue
    FROM stg_transactions GROUP BY ALL
)
SELECT year, month, salesperson_id, CAST(revenue AS DOUBLE) AS revenue_ngn,
       rank() OVER (PARTITION BY year, month ORDER BY revenue DESC) AS rank,
       count(*) OVER (PARTITION BY year, month) AS salespersons
FROM person_months
