SELECT 'categories' AS table_name, 'category_id' AS column_name, 'not_null' AS check_name, (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM categories)) AS rows_checked,
       (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM categories) WHERE category_id IS NULL) AS violations
UNION ALL
SELECT 'categories' AS table_name, 'category_name' AS column_name, 'not_null' AS check_name, (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM categories)) AS rows_checked,
       (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM categories) WHERE category_name IS NULL) AS violations
UNION ALL
SELECT 'categories' AS table_name, 'parent_category' AS column_name, 'not_null' AS check_name, (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM categories)) AS rows_checked,
       (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM categories) WHERE parent_category IS NULL) AS violations
UNION ALL
SELECT 'categories', 'category_id', 'unique', (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM categories)),
       (SELECT COALESCE(SUM(n), 0) FROM (SELECT category_id, COUNT(*) AS n FROM (SELECT DISTINCT * FROM categories) WHERE category_id IS NOT NULL GROUP BY category_id HAVING COUNT(*) > 1))
UNION ALL
SELECT 'suppliers' AS table_name, 'supplier_id' AS column_name, 'not_null' AS check_name, (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM suppliers)) AS rows_checked,
       (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM suppliers) WHERE supplier_id IS NULL) AS violations
UNION ALL
SELECT 'suppliers' AS table_name, 'supplier_name' AS column_name, 'not_null' AS check_name, (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM suppliers)) AS rows_checked,
       (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM suppliers) WHERE supplier_name IS NULL) AS violations
UNION ALL
SELECT 'suppliers' AS table_name, 'city' AS column_name, 'not_null' AS check_name, (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM suppliers)) AS rows_checked,
       (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM suppliers) WHERE city IS NULL) AS violations
UNION ALL
SELECT 'suppliers' AS table_name, 'lead_time_days' AS column_name, 'not_null' AS check_name, (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM suppliers)) AS rows_checked,
       (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM suppliers) WHERE lead_time_days IS NULL) AS violations
UNION ALL
SELECT 'suppliers', 'supplier_id', 'unique', (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM suppliers)),
       (SELECT COALESCE(SUM(n), 0) FROM (SELECT supplier_id, COUNT(*) AS n FROM (SELECT DISTINCT * FROM suppliers) WHERE supplier_id IS NOT NULL GROUP BY supplier_id HAVING COUNT(*) > 1))
UNION ALL
SELECT 'stores' AS table_name, 'store_id' AS column_name, 'not_null' AS check_name, (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM stores)) AS rows_checked,
       (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM stores) WHERE store_id IS NULL) AS violations
UNION ALL
SELECT 'stores' AS table_name, 'store_name' AS column_name, 'not_null' AS check_name, (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM stores)) AS rows_checked,
       (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM stores) WHERE store_name IS NULL) AS violations
UNION ALL
SELECT 'stores' AS table_name, 'city' AS column_name, 'not_null' AS check_name, (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM stores)) AS rows_checked,
       (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM stores) WHERE city IS NULL) AS violations
UNION ALL
SELECT 'stores' AS table_name, 'province' AS column_name, 'not_null' AS check_name, (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM stores)) AS rows_checked,
       (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM stores) WHERE province IS NULL) AS violations
UNION ALL
SELECT 'stores' AS table_name, 'store_type' AS column_name, 'not_null' AS check_name, (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM stores)) AS rows_checked,
       (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM stores) WHERE store_type IS NULL) AS violations
UNION ALL
SELECT 'stores' AS table_name, 'open_date' AS column_name, 'not_null' AS check_name, (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM stores)) AS rows_checked,
       (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM stores) WHERE open_date IS NULL) AS violations
UNION ALL
SELECT 'stores', 'store_id', 'unique', (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM stores)),
       (SELECT COALESCE(SUM(n), 0) FROM (SELECT store_id, COUNT(*) AS n FROM (SELECT DISTINCT * FROM stores) WHERE store_id IS NOT NULL GROUP BY store_id HAVING COUNT(*) > 1))
UNION ALL
SELECT 'customers' AS table_name, 'customer_id' AS column_name, 'not_null' AS check_name, (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM customers)) AS rows_checked,
       (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM customers) WHERE customer_id IS NULL) AS violations
UNION ALL
SELECT 'customers' AS table_name, 'full_name' AS column_name, 'not_null' AS check_name, (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM customers)) AS rows_checked,
       (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM customers) WHERE full_name IS NULL) AS violations
UNION ALL
SELECT 'customers' AS table_name, 'join_date' AS column_name, 'not_null' AS check_name, (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM customers)) AS rows_checked,
       (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM customers) WHERE join_date IS NULL) AS violations
UNION ALL
SELECT 'customers' AS table_name, 'member_tier' AS column_name, 'not_null' AS check_name, (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM customers)) AS rows_checked,
       (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM customers) WHERE member_tier IS NULL) AS violations
UNION ALL
SELECT 'customers', 'customer_id', 'unique', (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM customers)),
       (SELECT COALESCE(SUM(n), 0) FROM (SELECT customer_id, COUNT(*) AS n FROM (SELECT DISTINCT * FROM customers) WHERE customer_id IS NOT NULL GROUP BY customer_id HAVING COUNT(*) > 1))
UNION ALL
SELECT 'products' AS table_name, 'product_id' AS column_name, 'not_null' AS check_name, (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM products)) AS rows_checked,
       (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM products) WHERE product_id IS NULL) AS violations
UNION ALL
SELECT 'products' AS table_name, 'sku' AS column_name, 'not_null' AS check_name, (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM products)) AS rows_checked,
       (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM products) WHERE sku IS NULL) AS violations
UNION ALL
SELECT 'products' AS table_name, 'product_name' AS column_name, 'not_null' AS check_name, (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM products)) AS rows_checked,
       (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM products) WHERE product_name IS NULL) AS violations
UNION ALL
SELECT 'products' AS table_name, 'category_id' AS column_name, 'not_null' AS check_name, (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM products)) AS rows_checked,
       (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM products) WHERE category_id IS NULL) AS violations
UNION ALL
SELECT 'products' AS table_name, 'brand' AS column_name, 'not_null' AS check_name, (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM products)) AS rows_checked,
       (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM products) WHERE brand IS NULL) AS violations
UNION ALL
SELECT 'products' AS table_name, 'size' AS column_name, 'not_null' AS check_name, (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM products)) AS rows_checked,
       (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM products) WHERE size IS NULL) AS violations
UNION ALL
SELECT 'products' AS table_name, 'color' AS column_name, 'not_null' AS check_name, (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM products)) AS rows_checked,
       (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM products) WHERE color IS NULL) AS violations
UNION ALL
SELECT 'products' AS table_name, 'cost_price' AS column_name, 'not_null' AS check_name, (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM products)) AS rows_checked,
       (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM products) WHERE cost_price IS NULL) AS violations
UNION ALL
SELECT 'products' AS table_name, 'sell_price' AS column_name, 'not_null' AS check_name, (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM products)) AS rows_checked,
       (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM products) WHERE sell_price IS NULL) AS violations
UNION ALL
SELECT 'products' AS table_name, 'is_active' AS column_name, 'not_null' AS check_name, (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM products)) AS rows_checked,
       (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM products) WHERE is_active IS NULL) AS violations
UNION ALL
SELECT 'products', 'product_id', 'unique', (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM products)),
       (SELECT COALESCE(SUM(n), 0) FROM (SELECT product_id, COUNT(*) AS n FROM (SELECT DISTINCT * FROM products) WHERE product_id IS NOT NULL GROUP BY product_id HAVING COUNT(*) > 1))
UNION ALL
SELECT 'sales_transactions' AS table_name, 'transaction_id' AS column_name, 'not_null' AS check_name, (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM sales_transactions)) AS rows_checked,
       (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM sales_transactions) WHERE transaction_id IS NULL) AS violations
UNION ALL
SELECT 'sales_transactions' AS table_name, 'store_id' AS column_name, 'not_null' AS check_name, (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM sales_transactions)) AS rows_checked,
       (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM sales_transactions) WHERE store_id IS NULL) AS violations
UNION ALL
SELECT 'sales_transactions' AS table_name, 'channel' AS column_name, 'not_null' AS check_name, (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM sales_transactions)) AS rows_checked,
       (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM sales_transactions) WHERE channel IS NULL) AS violations
UNION ALL
SELECT 'sales_transactions' AS table_name, 'transaction_date' AS column_name, 'not_null' AS check_name, (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM sales_transactions)) AS rows_checked,
       (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM sales_transactions) WHERE transaction_date IS NULL) AS violations
UNION ALL
SELECT 'sales_transactions' AS table_name, 'total_amount' AS column_name, 'not_null' AS check_name, (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM sales_transactions)) AS rows_checked,
       (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM sales_transactions) WHERE total_amount IS NULL) AS violations
UNION ALL
SELECT 'sales_transactions' AS table_name, 'discount_amount' AS column_name, 'not_null' AS check_name, (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM sales_transactions)) AS rows_checked,
       (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM sales_transactions) WHERE discount_amount IS NULL) AS violations
UNION ALL
SELECT 'sales_transactions', 'transaction_id', 'unique', (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM sales_transactions)),
       (SELECT COALESCE(SUM(n), 0) FROM (SELECT transaction_id, COUNT(*) AS n FROM (SELECT DISTINCT * FROM sales_transactions) WHERE transaction_id IS NOT NULL GROUP BY transaction_id HAVING COUNT(*) > 1))
UNION ALL
SELECT 'sales_details' AS table_name, 'detail_id' AS column_name, 'not_null' AS check_name, (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM sales_details)) AS rows_checked,
       (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM sales_details) WHERE detail_id IS NULL) AS violations
UNION ALL
SELECT 'sales_details' AS table_name, 'transaction_id' AS column_name, 'not_null' AS check_name, (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM sales_details)) AS rows_checked,
       (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM sales_details) WHERE transaction_id IS NULL) AS violations
UNION ALL
SELECT 'sales_details' AS table_name, 'product_id' AS column_name, 'not_null' AS check_name, (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM sales_details)) AS rows_checked,
       (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM sales_details) WHERE product_id IS NULL) AS violations
UNION ALL
SELECT 'sales_details' AS table_name, 'quantity' AS column_name, 'not_null' AS check_name, (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM sales_details)) AS rows_checked,
       (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM sales_details) WHERE quantity IS NULL) AS violations
UNION ALL
SELECT 'sales_details' AS table_name, 'unit_price' AS column_name, 'not_null' AS check_name, (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM sales_details)) AS rows_checked,
       (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM sales_details) WHERE unit_price IS NULL) AS violations
UNION ALL
SELECT 'sales_details' AS table_name, 'unit_cost' AS column_name, 'not_null' AS check_name, (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM sales_details)) AS rows_checked,
       (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM sales_details) WHERE unit_cost IS NULL) AS violations
UNION ALL
SELECT 'sales_details' AS table_name, 'line_total' AS column_name, 'not_null' AS check_name, (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM sales_details)) AS rows_checked,
       (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM sales_details) WHERE line_total IS NULL) AS violations
UNION ALL
SELECT 'sales_details', 'detail_id', 'unique', (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM sales_details)),
       (SELECT COALESCE(SUM(n), 0) FROM (SELECT detail_id, COUNT(*) AS n FROM (SELECT DISTINCT * FROM sales_details) WHERE detail_id IS NOT NULL GROUP BY detail_id HAVING COUNT(*) > 1))
UNION ALL
SELECT 'purchase_orders' AS table_name, 'po_id' AS column_name, 'not_null' AS check_name, (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM purchase_orders)) AS rows_checked,
       (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM purchase_orders) WHERE po_id IS NULL) AS violations
UNION ALL
SELECT 'purchase_orders' AS table_name, 'supplier_id' AS column_name, 'not_null' AS check_name, (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM purchase_orders)) AS rows_checked,
       (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM purchase_orders) WHERE supplier_id IS NULL) AS violations
UNION ALL
SELECT 'purchase_orders' AS table_name, 'store_id' AS column_name, 'not_null' AS check_name, (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM purchase_orders)) AS rows_checked,
       (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM purchase_orders) WHERE store_id IS NULL) AS violations
UNION ALL
SELECT 'purchase_orders' AS table_name, 'order_date' AS column_name, 'not_null' AS check_name, (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM purchase_orders)) AS rows_checked,
       (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM purchase_orders) WHERE order_date IS NULL) AS violations
UNION ALL
SELECT 'purchase_orders' AS table_name, 'status' AS column_name, 'not_null' AS check_name, (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM purchase_orders)) AS rows_checked,
       (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM purchase_orders) WHERE status IS NULL) AS violations
UNION ALL
SELECT 'purchase_orders' AS table_name, 'total_cost' AS column_name, 'not_null' AS check_name, (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM purchase_orders)) AS rows_checked,
       (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM purchase_orders) WHERE total_cost IS NULL) AS violations
UNION ALL
SELECT 'purchase_orders', 'po_id', 'unique', (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM purchase_orders)),
       (SELECT COALESCE(SUM(n), 0) FROM (SELECT po_id, COUNT(*) AS n FROM (SELECT DISTINCT * FROM purchase_orders) WHERE po_id IS NOT NULL GROUP BY po_id HAVING COUNT(*) > 1))
UNION ALL
SELECT 'po_details' AS table_name, 'po_detail_id' AS column_name, 'not_null' AS check_name, (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM po_details)) AS rows_checked,
       (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM po_details) WHERE po_detail_id IS NULL) AS violations
UNION ALL
SELECT 'po_details' AS table_name, 'po_id' AS column_name, 'not_null' AS check_name, (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM po_details)) AS rows_checked,
       (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM po_details) WHERE po_id IS NULL) AS violations
UNION ALL
SELECT 'po_details' AS table_name, 'product_id' AS column_name, 'not_null' AS check_name, (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM po_details)) AS rows_checked,
       (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM po_details) WHERE product_id IS NULL) AS violations
UNION ALL
SELECT 'po_details' AS table_name, 'quantity' AS column_name, 'not_null' AS check_name, (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM po_details)) AS rows_checked,
       (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM po_details) WHERE quantity IS NULL) AS violations
UNION ALL
SELECT 'po_details' AS table_name, 'unit_cost' AS column_name, 'not_null' AS check_name, (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM po_details)) AS rows_checked,
       (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM po_details) WHERE unit_cost IS NULL) AS violations
UNION ALL
SELECT 'po_details', 'po_detail_id', 'unique', (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM po_details)),
       (SELECT COALESCE(SUM(n), 0) FROM (SELECT po_detail_id, COUNT(*) AS n FROM (SELECT DISTINCT * FROM po_details) WHERE po_detail_id IS NOT NULL GROUP BY po_detail_id HAVING COUNT(*) > 1))
UNION ALL
SELECT 'inventory_movements' AS table_name, 'movement_id' AS column_name, 'not_null' AS check_name, (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM inventory_movements)) AS rows_checked,
       (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM inventory_movements) WHERE movement_id IS NULL) AS violations
UNION ALL
SELECT 'inventory_movements' AS table_name, 'store_id' AS column_name, 'not_null' AS check_name, (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM inventory_movements)) AS rows_checked,
       (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM inventory_movements) WHERE store_id IS NULL) AS violations
UNION ALL
SELECT 'inventory_movements' AS table_name, 'product_id' AS column_name, 'not_null' AS check_name, (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM inventory_movements)) AS rows_checked,
       (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM inventory_movements) WHERE product_id IS NULL) AS violations
UNION ALL
SELECT 'inventory_movements' AS table_name, 'movement_date' AS column_name, 'not_null' AS check_name, (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM inventory_movements)) AS rows_checked,
       (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM inventory_movements) WHERE movement_date IS NULL) AS violations
UNION ALL
SELECT 'inventory_movements' AS table_name, 'movement_type' AS column_name, 'not_null' AS check_name, (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM inventory_movements)) AS rows_checked,
       (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM inventory_movements) WHERE movement_type IS NULL) AS violations
UNION ALL
SELECT 'inventory_movements' AS table_name, 'quantity' AS column_name, 'not_null' AS check_name, (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM inventory_movements)) AS rows_checked,
       (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM inventory_movements) WHERE quantity IS NULL) AS violations
UNION ALL
SELECT 'inventory_movements', 'movement_id', 'unique', (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM inventory_movements)),
       (SELECT COALESCE(SUM(n), 0) FROM (SELECT movement_id, COUNT(*) AS n FROM (SELECT DISTINCT * FROM inventory_movements) WHERE movement_id IS NOT NULL GROUP BY movement_id HAVING COUNT(*) > 1))
UNION ALL
SELECT 'marketing_campaigns' AS table_name, 'campaign_id' AS column_name, 'not_null' AS check_name, (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM marketing_campaigns)) AS rows_checked,
       (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM marketing_campaigns) WHERE campaign_id IS NULL) AS violations
UNION ALL
SELECT 'marketing_campaigns' AS table_name, 'campaign_name' AS column_name, 'not_null' AS check_name, (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM marketing_campaigns)) AS rows_checked,
       (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM marketing_campaigns) WHERE campaign_name IS NULL) AS violations
UNION ALL
SELECT 'marketing_campaigns' AS table_name, 'channel' AS column_name, 'not_null' AS check_name, (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM marketing_campaigns)) AS rows_checked,
       (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM marketing_campaigns) WHERE channel IS NULL) AS violations
UNION ALL
SELECT 'marketing_campaigns' AS table_name, 'start_date' AS column_name, 'not_null' AS check_name, (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM marketing_campaigns)) AS rows_checked,
       (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM marketing_campaigns) WHERE start_date IS NULL) AS violations
UNION ALL
SELECT 'marketing_campaigns' AS table_name, 'end_date' AS column_name, 'not_null' AS check_name, (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM marketing_campaigns)) AS rows_checked,
       (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM marketing_campaigns) WHERE end_date IS NULL) AS violations
UNION ALL
SELECT 'marketing_campaigns' AS table_name, 'budget' AS column_name, 'not_null' AS check_name, (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM marketing_campaigns)) AS rows_checked,
       (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM marketing_campaigns) WHERE budget IS NULL) AS violations
UNION ALL
SELECT 'marketing_campaigns' AS table_name, 'discount_pct' AS column_name, 'not_null' AS check_name, (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM marketing_campaigns)) AS rows_checked,
       (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM marketing_campaigns) WHERE discount_pct IS NULL) AS violations
UNION ALL
SELECT 'marketing_campaigns', 'campaign_id', 'unique', (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM marketing_campaigns)),
       (SELECT COALESCE(SUM(n), 0) FROM (SELECT campaign_id, COUNT(*) AS n FROM (SELECT DISTINCT * FROM marketing_campaigns) WHERE campaign_id IS NOT NULL GROUP BY campaign_id HAVING COUNT(*) > 1))
UNION ALL
SELECT 'products', 'category_id', 'foreign_key', (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM products)),
       (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM products) s WHERE s.category_id IS NOT NULL AND s.category_id NOT IN (SELECT category_id FROM categories WHERE category_id IS NOT NULL))
UNION ALL
SELECT 'products', 'supplier_id', 'foreign_key', (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM products)),
       (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM products) s WHERE s.supplier_id IS NOT NULL AND s.supplier_id NOT IN (SELECT supplier_id FROM suppliers WHERE supplier_id IS NOT NULL))
UNION ALL
SELECT 'sales_transactions', 'store_id', 'foreign_key', (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM sales_transactions)),
       (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM sales_transactions) s WHERE s.store_id IS NOT NULL AND s.store_id NOT IN (SELECT store_id FROM stores WHERE store_id IS NOT NULL))
UNION ALL
SELECT 'sales_transactions', 'customer_id', 'foreign_key', (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM sales_transactions)),
       (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM sales_transactions) s WHERE s.customer_id IS NOT NULL AND s.customer_id NOT IN (SELECT customer_id FROM customers WHERE customer_id IS NOT NULL))
UNION ALL
SELECT 'sales_details', 'transaction_id', 'foreign_key', (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM sales_details)),
       (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM sales_details) s WHERE s.transaction_id IS NOT NULL AND s.transaction_id NOT IN (SELECT transaction_id FROM sales_transactions WHERE transaction_id IS NOT NULL))
UNION ALL
SELECT 'sales_details', 'product_id', 'foreign_key', (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM sales_details)),
       (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM sales_details) s WHERE s.product_id IS NOT NULL AND s.product_id NOT IN (SELECT product_id FROM products WHERE product_id IS NOT NULL))
UNION ALL
SELECT 'purchase_orders', 'supplier_id', 'foreign_key', (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM purchase_orders)),
       (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM purchase_orders) s WHERE s.supplier_id IS NOT NULL AND s.supplier_id NOT IN (SELECT supplier_id FROM suppliers WHERE supplier_id IS NOT NULL))
UNION ALL
SELECT 'purchase_orders', 'store_id', 'foreign_key', (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM purchase_orders)),
       (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM purchase_orders) s WHERE s.store_id IS NOT NULL AND s.store_id NOT IN (SELECT store_id FROM stores WHERE store_id IS NOT NULL))
UNION ALL
SELECT 'po_details', 'po_id', 'foreign_key', (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM po_details)),
       (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM po_details) s WHERE s.po_id IS NOT NULL AND s.po_id NOT IN (SELECT po_id FROM purchase_orders WHERE po_id IS NOT NULL))
UNION ALL
SELECT 'po_details', 'product_id', 'foreign_key', (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM po_details)),
       (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM po_details) s WHERE s.product_id IS NOT NULL AND s.product_id NOT IN (SELECT product_id FROM products WHERE product_id IS NOT NULL))
UNION ALL
SELECT 'inventory_movements', 'store_id', 'foreign_key', (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM inventory_movements)),
       (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM inventory_movements) s WHERE s.store_id IS NOT NULL AND s.store_id NOT IN (SELECT store_id FROM stores WHERE store_id IS NOT NULL))
UNION ALL
SELECT 'inventory_movements', 'product_id', 'foreign_key', (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM inventory_movements)),
       (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM inventory_movements) s WHERE s.product_id IS NOT NULL AND s.product_id NOT IN (SELECT product_id FROM products WHERE product_id IS NOT NULL))
