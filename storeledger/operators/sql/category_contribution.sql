, g AS (
  SELECT p.parent_category, p.category, SUM(f.quantity) AS total_qty, SUM(f.net_revenue) AS revenue,
         SUM(f.gross_profit) AS profit
  FROM fact_sales f JOIN dim_product p ON f.product_id = p.product_id
  GROUP BY p.parent_category, p.category
)
SELECT parent_category, category, total_qty, revenue, profit,
       CASE WHEN revenue <> 0 THEN
         CAST(sign(profit) * sign(revenue) * ((2 * abs(CAST(profit * 100 AS HUGEINT)) * 1000 + abs(CAST(revenue * 100 AS HUGEINT))) // (2 * abs(CAST(revenue * 100 AS HUGEINT)))) AS DOUBLE) / 10
       END AS margin_pct
FROM g
