, sku AS (
  SELECT p.product_id, p.product_name, p.category, p.margin_pct < 25 AS is_thin,
         SUM(f.net_revenue) AS revenue, SUM(f.gross_profit) AS profit
  FROM scoped f JOIN dim_product p ON f.product_id = p.product_id
  GROUP BY p.product_id, p.product_name, p.category, p.margin_pct
), roll AS (
  SELECT product_name, category, SUM(revenue) AS revenue FROM sku WHERE category IS NOT NULL GROUP BY 1, 2
), top AS (
  SELECT revenue, row_number() OVER (ORDER BY revenue DESC, product_name, category) AS rn FROM roll
), t AS (SELECT SUM(revenue) AS total, SUM(profit) AS profit, COUNT(*) AS skus_sold,
                COUNT(DISTINCT category) AS categories, COUNT(*) FILTER (WHERE is_thin) AS thin_skus FROM sku)
SELECT skus_sold, categories,
       CASE WHEN total <> 0 THEN 100.0 * CAST((SELECT SUM(revenue) FROM top WHERE rn <= 10) AS DOUBLE) / CAST(total AS DOUBLE) END AS top10_share_pct,
       CASE WHEN total <> 0 THEN 100.0 * CAST((SELECT revenue FROM top WHERE rn = 1) AS DOUBLE) / CAST(total AS DOUBLE) END AS top1_share_pct,
       CASE WHEN total <> 0 THEN 100.0 * CAST(profit AS DOUBLE) / CAST(total AS DOUBLE) END AS margin_pct,
       thin_skus
FROM t
