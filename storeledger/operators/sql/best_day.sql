, d AS (SELECT date_key, SUM(net_revenue) AS revenue FROM scoped GROUP BY date_key)
SELECT CAST(strptime(CAST(date_key AS VARCHAR), '%Y%m%d') AS DATE) AS sale_date, revenue
FROM d ORDER BY revenue DESC, date_key LIMIT 1
