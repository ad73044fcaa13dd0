, g AS (
  SELECT p.product_name, SUM(f.net_revenue) AS revenue, SUM(f.quantity) AS units
  FROM scoped f JOIN dim_product p ON f.product_id = p.product_id GROUP BY p.product_name
), r AS (SELECT *, row_number() OVER (ORDER BY revenue DESC, product_name ASC NULLS LAST) AS rn FROM g)
SELECT CAST(rn AS INTEGER) AS rank, product_name, revenue, units FROM r WHERE rn <= 6
