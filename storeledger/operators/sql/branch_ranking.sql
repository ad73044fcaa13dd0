, g AS (
  SELECT s.store_name, s.city, s.store_type, COUNT(DISTINCT f.transaction_id) AS baskets,
         SUM(f.net_revenue) AS revenue, SUM(f.gross_profit) AS profit
  FROM scoped f JOIN store_list s ON f.store_id = s.store_id
  GROUP BY s.store_name, s.city, s.store_type
)
SELECT CAST(row_number() OVER (ORDER BY revenue DESC, store_name, city) AS INTEGER) AS rank,
       store_name, replace(store_name, 'Lumen ', '') AS short_name, city, store_type, baskets, revenue, profit,
       CASE WHEN SUM(revenue) OVER () <> 0 THEN 100.0 * CAST(revenue AS DOUBLE) / CAST(SUM(revenue) OVER () AS DOUBLE) END AS share_pct,
       CASE WHEN revenue <> 0 THEN 100.0 * CAST(profit AS DOUBLE) / CAST(revenue AS DOUBLE) END AS margin_pct,
       CASE WHEN baskets <> 0 THEN CAST(revenue AS DOUBLE) / baskets END AS avg_order_value
FROM g
