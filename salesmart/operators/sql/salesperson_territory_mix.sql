, pairs AS (
    SELECT salesperson_id, distributor_id, sum(CAST(revenue_ngn AS DECIMAL(18,4))) AS revenue
    FROM stg_transactions GROUP BY ALL
), outlets AS (
    SELECT distributor_id, min(region) AS region FROM stg_distributors
    WHERE distributor_id IS NOT NULL GROUP BY distributor_id
), people AS (
    SELECT salesperson_id, min(region) AS territory FROM stg_salespersons
    WHERE salesperson_id IS NOT NULL GROUP BY salesperson_id
), placed AS (
    SELECT p.salesperson_id, p.revenue, o.region, s.territory,
           o.region IS NOT NULL AND s.territory IS NOT NULL AS known
    FROM pairs p
    LEFT JOIN outlets o ON p.distributor_id = o.distributor_id
    LEFT JOIN people s ON p.salesperson_id = s.salesperson_id
), sums AS (
    SELECT salesperson_id,
           CAST(sum(revenue) AS DOUBLE) AS revenue_ngn,
           CAST(coalesce(sum(revenue) FILTER (WHERE known AND region = territory), 0) AS DOUBLE) AS in_territory_ngn,
           CAST(coalesce(sum(revenue) FILTER (WHERE known AND region <> territory), 0) AS DOUBLE) AS out_of_territory_ngn,
           CAST(coalesce(sum(revenue) FILTER (WHERE NOT known), 0) AS DOUBLE) AS unplaced_ngn
    FROM placed GROUP BY salesperson_id
)
SELECT *, CASE WHEN revenue_ngn > 0 THEN in_territory_ngn / revenue_ngn * 100 END AS in_territory_pct
FROM sums
