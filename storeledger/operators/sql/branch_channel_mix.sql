, g AS (
  SELECT s.store_name, f.channel, SUM(f.net_revenue) AS revenue
  FROM scoped f JOIN store_list s ON f.store_id = s.store_id GROUP BY s.store_name, f.channel
), grid AS (
  SELECT a.store_name, b.channel FROM (SELECT DISTINCT store_name FROM g) a, (SELECT DISTINCT channel FROM g) b
), j AS (
  SELECT grid.store_name, grid.channel, CAST(COALESCE(g.revenue, 0) AS DECIMAL(24,2)) AS revenue
  FROM grid LEFT JOIN g ON grid.store_name = g.store_name AND grid.channel = g.channel
)
SELECT store_name, channel, revenue,
       CASE WHEN SUM(revenue) OVER (PARTITION BY store_name) <> 0
            THEN 100.0 * CAST(revenue AS DOUBLE) / CAST(SUM(revenue) OVER (PARTITION BY store_name) AS DOUBLE) END AS share_pct
FROM j
