, g AS (
  SELECT p.size, CASE p.size WHEN 'S' THEN 1 WHEN 'M' THEN 2 WHEN 'L' THEN 3 WHEN 'XL' THEN 4 WHEN 'All Size' THEN 5 END AS position,
         SUM(f.quantity) AS units
  FROM scoped f JOIN dim_product p ON f.product_id = p.product_id
  WHERE p.size IN ('S', 'M', 'L', 'XL', 'All Size')
  GROUP BY p.size
)
SELECT size, CAST(position AS INTEGER) AS position, units,
       row_number() OVER (ORDER BY units DESC, position) = 1 AS is_best
FROM g
