SELECT s.store_name, CAST(f.date_key // 10000 AS INTEGER) AS year, CAST(f.date_key // 100 % 100 AS INTEGER) AS month,
       SUM(f.net_revenue) AS revenue
FROM scoped f JOIN store_list s ON f.store_id = s.store_id
GROUP BY 1, 2, 3
