SELECT 'categories' AS table_name, (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM categories)) AS rows_written
UNION ALL
SELECT 'suppliers' AS table_name, (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM suppliers)) AS rows_written
UNION ALL
SELECT 'stores' AS table_name, (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM stores)) AS rows_written
UNION ALL
SELECT 'customers' AS table_name, (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM customers)) AS rows_written
UNION ALL
SELECT 'products' AS table_name, (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM products)) AS rows_written
UNION ALL
SELECT 'sales_transactions' AS table_name, (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM sales_transactions)) AS rows_written
UNION ALL
SELECT 'sales_details' AS table_name, (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM sales_details)) AS rows_written
UNION ALL
SELECT 'purchase_orders' AS table_name, (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM purchase_orders)) AS rows_written
UNION ALL
SELECT 'po_details' AS table_name, (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM po_details)) AS rows_written
UNION ALL
SELECT 'inventory_movements' AS table_name, (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM inventory_movements)) AS rows_written
UNION ALL
SELECT 'marketing_campaigns' AS table_name, (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM marketing_campaigns)) AS rows_written
