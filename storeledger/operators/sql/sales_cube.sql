, attributed AS (
  SELECT f.transaction_id, f.quantity, f.net_revenue, f.gross_profit, f.store_id, p.category_id,
         CAST(date_trunc('month', strptime(CAST(f.date_key AS VARCHAR), '%Y%m%d')) AS DATE) AS month
  FROM fact_sales f LEFT JOIN (SELECT DISTINCT product_id, category_id FROM products) p ON f.product_id = p.product_id
)
SELECT GROUPING(store_id) = 1 AS all_stores, GROUPING(category_id) = 1 AS all_categories, GROUPING(month) = 1 AS all_months,
       store_id, category_id, month, COUNT(DISTINCT transaction_id) AS baskets, SUM(quantity) AS units, SUM(net_revenue) AS revenue,
       SUM(gross_profit) AS profit
FROM attributed GROUP BY CUBE (store_id, category_id, month)
