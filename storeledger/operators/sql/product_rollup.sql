, g AS (
  SELECT p.product_name, p.category, SUM(f.quantity) AS qty, SUM(f.net_revenue) AS revenue, SUM(f.gross_profit) AS profit
  FROM scoped f JOIN dim_product p ON f.product_id = p.product_id
  WHERE p.category IS NOT NULL
  GROUP BY p.product_name, p.category
), r AS (SELECT *, row_number() OVER (ORDER BY revenue DESC, product_name, category) AS rn FROM g)
SELECT CAST(rn AS INTEGER) AS rank, product_name, category, qty, revenue, profit,
       CASE WHEN revenue <> 0 THEN 100.0 * CAST(profit AS DOUBLE) / CAST(revenue AS DOUBLE) END AS margin_pct
FROM r WHERE rn <= 10
