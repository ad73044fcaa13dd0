SELECT CAST(COALESCE((SELECT SUM(total_amount) FROM st), 0) AS DECIMAL(24,2)) AS header_total,
       CAST(COALESCE((SELECT SUM(net_revenue) FROM fact_sales), 0) AS DECIMAL(24,2)) AS fact_total,
       CAST(abs(COALESCE((SELECT SUM(total_amount) FROM st), 0) - COALESCE((SELECT SUM(net_revenue) FROM fact_sales), 0)) AS DECIMAL(24,2)) AS difference,
       (SELECT COUNT(DISTINCT transaction_id) FROM st) AS headers,
       (SELECT COUNT(*) FROM fact_sales) AS fact_lines,
       abs(COALESCE((SELECT SUM(total_amount) FROM st), 0) - COALESCE((SELECT SUM(net_revenue) FROM fact_sales), 0)) < 1 AS passed
