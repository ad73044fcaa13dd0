SELECT store_id, product_id, SUM(quantity) AS units, COUNT(*) AS lines, SUM(net_revenue) AS net_revenue
FROM fact_sales GROUP BY store_id, product_id
