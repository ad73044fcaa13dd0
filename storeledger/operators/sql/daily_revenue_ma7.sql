, d AS (SELECT date_key, SUM(net_revenue) AS revenue FROM scoped GROUP BY date_key)
SELECT CAST(strptime(CAST(date_key AS VARCHAR), '%Y%m%d') AS DATE) AS sale_date, revenue,
       AVG(CAST(revenue AS DOUBLE)) OVER (ORDER BY date_key ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS ma7
FROM d
