, g AS (
  SELECT s.store_name, s.city, s.store_type, COUNT(DISTINCT f.transaction_id) AS baskets,
         SUM(f.net_revenue) AS total_revenue, SUM(f.gross_profit) AS total_profit
  FROM fact_sales f JOIN store_list s ON f.store_id = s.store_id
  GROUP BY s.store_name, s.city, s.store_type
)
SELECT store_name, city, store_type, baskets, total_revenue, total_profit,
       CAST((2 * CAST(total_revenue * 100 AS HUGEINT) + baskets * 100) // (2 * baskets * 100) AS DOUBLE) AS avg_order_value
FROM g
