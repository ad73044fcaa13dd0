, g AS (
  SELECT s.store_name, s.store_type, SUM(f.net_revenue) AS revenue, SUM(f.gross_profit) AS profit
  FROM scoped f JOIN store_list s ON f.store_id = s.store_id
  GROUP BY s.store_name, s.city, s.store_type
), m AS (SELECT *, CASE WHEN revenue <> 0 THEN 100.0 * CAST(profit AS DOUBLE) / CAST(revenue AS DOUBLE) END AS margin FROM g),
best AS (SELECT store_name, revenue FROM m ORDER BY revenue DESC, store_name LIMIT 1),
worst AS (SELECT store_name, revenue FROM m ORDER BY revenue ASC, store_name LIMIT 1),
bm AS (SELECT store_name, margin FROM m ORDER BY margin DESC NULLS LAST, store_name LIMIT 1),
reg AS (SELECT COUNT(*) AS n, AVG(CAST(revenue AS DOUBLE)) AS mean FROM m WHERE store_type = 'regular')
SELECT best.store_name AS best_store, best.revenue AS best_revenue, worst.store_name AS worst_store,
       worst.revenue AS worst_revenue,
       CASE WHEN worst.revenue <> 0 THEN CAST(best.revenue AS DOUBLE) / CAST(worst.revenue AS DOUBLE) END AS ratio,
       reg.n AS regular_stores, reg.mean AS regular_mean, bm.store_name AS best_margin_store, bm.margin AS best_margin_pct
FROM best, worst, bm, reg
