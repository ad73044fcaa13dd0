, d AS (
  SELECT CAST(strptime(CAST(date_key AS VARCHAR), '%Y%m%d') AS DATE) AS dt, SUM(net_revenue) AS revenue
  FROM scoped GROUP BY date_key
)
SELECT CAST(isodow(dt) - 1 AS INTEGER) AS day_of_week, dayname(dt) AS day_name,
       CAST(SUM(revenue) AS DOUBLE) / COUNT(*) AS avg_revenue
FROM d GROUP BY 1, 2
