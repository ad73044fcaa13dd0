, g AS (
  SELECT p.color, SUM(f.quantity) AS units
  FROM scoped f JOIN dim_product p ON f.product_id = p.product_id GROUP BY p.color
)
SELECT CAST(row_number() OVER (ORDER BY units DESC, color) AS INTEGER) AS rank, color, units FROM g
