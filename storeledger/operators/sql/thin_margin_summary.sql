, sku AS (
  SELECT p.product_id, p.product_name || ' (' || p.size || ')' AS label, p.margin_pct < 25 AS is_thin,
         SUM(f.net_revenue) AS revenue, SUM(f.gross_profit) AS profit
  FROM scoped f JOIN dim_product p ON f.product_id = p.product_id
  GROUP BY p.product_id, p.product_name, p.size, p.margin_pct
), top AS (SELECT product_id, label, revenue FROM sku WHERE is_thin ORDER BY revenue DESC, product_id LIMIT 1),
a AS (
  SELECT COUNT(*) FILTER (WHERE is_thin) AS thin_skus,
         COALESCE(SUM(revenue) FILTER (WHERE is_thin), 0) AS thin_rev, SUM(revenue) AS rev,
         COALESCE(SUM(profit) FILTER (WHERE is_thin), 0) AS thin_profit, SUM(profit) AS profit
  FROM sku
)
SELECT thin_skus,
       CASE WHEN rev <> 0 THEN 100.0 * CAST(thin_rev AS DOUBLE) / CAST(rev AS DOUBLE) END AS revenue_share_pct,
       CASE WHEN profit <> 0 THEN 100.0 * CAST(thin_profit AS DOUBLE) / CAST(profit AS DOUBLE) END AS profit_share_pct,
       (SELECT product_id FROM top) AS top_product_id,
       (SELECT label FROM top) AS top_label,
       (SELECT revenue FROM top) AS top_revenue
FROM a
