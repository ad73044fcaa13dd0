, g AS (
  SELECT s.store_id, s.store_name, SUM(f.net_revenue) AS revenue
  FROM scoped f JOIN store_list s ON f.store_id = s.store_id GROUP BY s.store_id, s.store_name
), r AS (SELECT *, row_number() OVER (ORDER BY revenue DESC, store_name, store_id) AS rn FROM g)
SELECT CAST(rn AS INTEGER) AS rank, store_name, revenue, rn = 1 AS is_best, rn = MAX(rn) OVER () AS is_last FROM r
