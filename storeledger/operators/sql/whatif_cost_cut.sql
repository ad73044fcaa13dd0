, t AS (
  SELECT COUNT(*) AS thin_skus, CAST(COALESCE(SUM(q.cost), 0) AS DECIMAL(24,2)) AS cogs
  FROM sold q JOIN dim_product p ON q.product_id = p.product_id
  WHERE p.margin_pct < 25 AND q.product_id IN (SELECT product_id FROM scoped)
)
SELECT CAST(c.cut_pct AS INTEGER) AS cut_pct, thin_skus, cogs, CAST(cogs AS DOUBLE) * c.cut_pct / 100.0 AS profit_gain
FROM t, (VALUES (5), (10)) c(cut_pct)
