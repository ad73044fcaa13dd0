SELECT CAST(date_key // 10000 AS INTEGER) AS year, CAST(date_key // 100 % 100 AS INTEGER) AS month, channel,
       SUM(net_revenue) AS revenue
FROM scoped GROUP BY 1, 2, 3
