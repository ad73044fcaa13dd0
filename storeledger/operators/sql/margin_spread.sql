, g AS (
  SELECT SUM(f.net_revenue) AS revenue, SUM(f.gross_profit) AS profit
  FROM scoped f JOIN store_list s ON f.store_id = s.store_id
  GROUP BY s.store_name, s.city, s.store_type
), m AS (SELECT 100.0 * CAST(profit AS DOUBLE) / CAST(revenue AS DOUBLE) AS margin FROM g WHERE revenue <> 0)
SELECT MIN(margin) AS min_margin_pct, MAX(margin) AS max_margin_pct, MAX(margin) - MIN(margin) AS spread,
       MAX(margin) - MIN(margin) < 2 AS narrow
FROM m HAVING COUNT(*) > 0
