, g AS (
  SELECT s.store_name, SUM(f.net_revenue) AS revenue
  FROM scoped f JOIN store_list s ON f.store_id = s.store_id
  WHERE s.store_type = 'regular'
  GROUP BY s.store_name, s.city, s.store_type
), r AS (SELECT *, row_number() OVER (ORDER BY revenue, store_name) AS rn FROM g),
m AS (SELECT CAST(SUM(gross_profit) AS DOUBLE) / CAST(SUM(net_revenue) AS DOUBLE) AS overall_margin FROM fact_sales)
SELECT a.store_name AS store, b.store_name AS peer, b.revenue - a.revenue AS revenue_gain, m.overall_margin,
       CAST(b.revenue - a.revenue AS DOUBLE) * m.overall_margin AS profit_gain
FROM r a JOIN r b ON a.rn = 1 AND b.rn = 2, m
