SELECT transaction_id, transaction_date, revenue_ngn, cogs_ngn, gross_profit_ngn,
       gross_profit_ngn - (revenue_ngn - cogs_ngn) AS difference_ngn
FROM stg_transactions
WHERE revenue_ngn IS NOT NULL AND cogs_ngn IS NOT NULL AND gross_profit_ngn IS NOT NULL
  AND abs(gross_profit_ngn - (revenue_ngn - cogs_ngn)) > 0.01
