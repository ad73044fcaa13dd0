, a AS (
  SELECT SUM(stock_value) AS stock_value, SUM(stock_now) AS stock_units,
         COUNT(*) FILTER (WHERE qty_sold > 24 AND stock_now * 12 < qty_sold) AS urgent,
         COUNT(*) FILTER (WHERE qty_sold > 24 AND stock_now * 12 >= qty_sold AND stock_now * 12 < 2 * qty_sold) AS soon,
         COUNT(*) FILTER (WHERE is_dead) AS dead_skus,
         COALESCE(SUM(stock_value) FILTER (WHERE is_dead), 0) AS dead_value
  FROM positions
)
SELECT stock_value, stock_units, urgent, soon, dead_skus, dead_value,
       CASE WHEN stock_value <> 0 THEN 100.0 * CAST(dead_value AS DOUBLE) / CAST(stock_value AS DOUBLE) END AS dead_share_pct
FROM a
