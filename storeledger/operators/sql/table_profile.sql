SELECT 'categories' AS table_name, true AS present, (SELECT COUNT(*) FROM categories) AS rows,
       (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM categories)) AS distinct_rows
UNION ALL
SELECT 'suppliers' AS table_name, true AS present, (SELECT COUNT(*) FROM suppliers) AS rows,
       (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM suppliers)) AS distinct_rows
UNION ALL
SELECT 'stores' AS table_name, true AS present, (SELECT COUNT(*) FROM stores) AS rows,
       (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM stores)) AS distinct_rows
UNION ALL
SELECT 'customers' AS table_name, true AS present, (SELECT COUNT(*) FROM customers) AS rows,
       (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM customers)) AS distinct_rows
UNION ALL
SELECT 'products' AS table_name, true AS present, (SELECT COUNT(*) FROM products) AS rows,
       (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM products)) AS distinct_rows
UNION ALL
SELECT 'sales_transactions' AS table_name, true AS present, (SELECT COUNT(*) FROM sales_transactions) AS rows,
       (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM sales_transactions)) AS distinct_rows
UNION ALL
SELECT 'sales_details' AS table_name, true AS present, (SELECT COUNT(*) FROM sales_details) AS rows,
       (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM sales_details)) AS distinct_rows
UNION ALL
SELECT 'purchase_orders' AS table_name, true AS present, (SELECT COUNT(*) FROM purchase_orders) AS rows,
       (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM purchase_orders)) AS distinct_rows
UNION ALL
SELECT 'po_details' AS table_name, true AS present, (SELECT COUNT(*) FROM po_details) AS rows,
       (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM po_details)) AS distinct_rows
UNION ALL
SELECT 'inventory_movements' AS table_name, true AS present, (SELECT COUNT(*) FROM inventory_movements) AS rows,
       (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM inventory_movements)) AS distinct_rows
UNION ALL
SELECT 'marketing_campaigns' AS table_name, true AS present, (SELECT COUNT(*) FROM marketing_campaigns) AS rows,
       (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM marketing_campaigns)) AS distinct_rows
