SELECT CAST(date_key // 10000 AS INTEGER) AS year, CAST(date_key // 100 % 100 AS INTEGER) AS month,
       monthname(make_date(CAST(date_key // 10000 AS INTEGER), CAST(date_key // 100 % 100 AS INTEGER), 1)) AS month_name,
       COUNT(DISTINCT transaction_id) AS baskets, SUM(net_revenue) AS revenue, SUM(gross_profit) AS profit
FROM fact_sales WHERE date_key IS NOT NULL GROUP BY 1, 2, 3
