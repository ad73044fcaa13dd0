, b AS (SELECT transaction_id, COUNT(*) AS n, SUM(quantity) AS units, SUM(net_revenue) AS value FROM fact_sales GROUP BY 1)
SELECT COUNT(*) AS baskets, AVG(CAST(n AS DOUBLE)) AS mean_lines, AVG(CAST(units AS DOUBLE)) AS mean_units,
       AVG(CAST(value AS DOUBLE)) AS mean_value, MAX(n) AS max_lines
FROM b
