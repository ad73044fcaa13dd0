, g AS (
  SELECT f.product_id, SUM(f.quantity) AS qty, SUM(f.net_revenue) AS revenue, SUM(f.gross_profit) AS profit
  FROM scoped f GROUP BY f.product_id
)
SELECT p.product_id, p.product_name, p.size, p.category, p.margin_pct AS list_margin, g.qty, g.revenue, g.profit,
       CASE WHEN g.revenue <> 0 THEN 100.0 * CAST(g.profit AS DOUBLE) / CAST(g.revenue AS DOUBLE) END AS margin_pct,
       p.margin_pct < 25 AS is_thin,
       p.product_name || ' (' || p.size || ')' AS label
FROM g JOIN dim_product p ON g.product_id = p.product_id
