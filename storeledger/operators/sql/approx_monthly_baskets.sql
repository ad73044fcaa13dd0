SELECT CAST(date_key // 10000 AS INTEGER) AS year, CAST(date_key // 100 % 100 AS INTEGER) AS month,
       CAST(COUNT(DISTINCT transaction_id) AS DOUBLE) AS baskets_approx, SUM(net_revenue) AS revenue
FROM fact_sales WHERE date_key IS NOT NULL GROUP BY 1, 2
