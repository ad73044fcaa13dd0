, g AS (
  SELECT s.store_name, SUM(f.net_revenue) AS revenue
  FROM scoped f JOIN store_list s ON f.store_id = s.store_id
  WHERE s.store_type = 'regular'
  GROUP BY s.store_name, s.city, s.store_type
), r AS (SELECT *, row_number() OVER (ORDER BY revenue, store_name) AS rn FROM g)
SELECT a.store_name AS weakest_store, a.revenue AS weakest_revenue, b.store_name AS next_store, b.revenue AS next_revenue,
       CASE WHEN b.revenue <> 0 THEN 100.0 * CAST(a.revenue AS DOUBLE) / CAST(b.revenue AS DOUBLE) END AS ratio_pct
FROM r a JOIN r b ON a.rn = 1 AND b.rn = 2
