, person_months AS (
    SELECT salesperson_id, CAST(year(transaction_date) AS BIGINT) AS year,
           CAST(month(transaction_date) AS BIGINT) AS month,
           CAST(sum(CAST(revenue_ngn AS DECIMAL(18,4))) AS DOUBLE) AS revenue_ngn
    FROM stg_transactions GROUP BY ALL
)
SELECT *, CAST(sum(CAST(revenue_ngn AS DECIMAL(18,4)))
                 OVER (PARTITION BY salesperson_id ORDER BY year, month
                       ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS DOUBLE) AS rolling_3_rows_ngn
FROM person_months
