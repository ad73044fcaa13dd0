, g AS (
  SELECT p.parent_category, SUM(f.net_revenue) AS revenue, SUM(f.gross_profit) AS profit
  FROM scoped f JOIN dim_product p ON f.product_id = p.product_id
  GROUP BY p.parent_category
)
SELECT parent_category, revenue, profit,
       CASE WHEN revenue <> 0 THEN 100.0 * CAST(profit AS DOUBLE) / CAST(revenue AS DOUBLE) END AS margin_pct,
       CASE WHEN SUM(revenue) OVER () <> 0 THEN 100.0 * CAST(revenue AS DOUBLE) / CAST(SUM(revenue) OVER () AS DOUBLE) END AS share_pct
FROM g
