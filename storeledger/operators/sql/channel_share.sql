, g AS (SELECT channel, SUM(net_revenue) AS revenue, COUNT(DISTINCT transaction_id) AS baskets FROM scoped GROUP BY channel)
SELECT channel, revenue, baskets,
       CASE WHEN SUM(revenue) OVER () <> 0 THEN 100.0 * CAST(revenue AS DOUBLE) / CAST(SUM(revenue) OVER () AS DOUBLE) END AS share_pct
FROM g
