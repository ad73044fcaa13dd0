, g AS (
  SELECT h.payment_method, SUM(f.net_revenue) AS revenue, COUNT(DISTINCT f.transaction_id) AS baskets
  FROM scoped f JOIN (SELECT DISTINCT transaction_id, payment_method FROM st) h ON f.transaction_id = h.transaction_id
  GROUP BY h.payment_method
)
SELECT payment_method, revenue, baskets,
       CASE WHEN SUM(revenue) OVER () <> 0 THEN 100.0 * CAST(revenue AS DOUBLE) / CAST(SUM(revenue) OVER () AS DOUBLE) END AS share_pct
FROM g
