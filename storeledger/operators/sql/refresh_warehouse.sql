, dated AS (
  SELECT sale_date AS d FROM hdr
  UNION ALL SELECT d FROM mv
), bounds AS (
  SELECT LEAST(DATE '2024-04-01' - INTERVAL 30 DAY, COALESCE(MIN(d), DATE '2024-04-01' - INTERVAL 30 DAY)) AS lo,
         GREATEST(DATE '2025-03-31' + INTERVAL 15 DAY, COALESCE(MAX(d), DATE '2025-03-31' + INTERVAL 15 DAY)) AS hi
  FROM dated
), days AS (
  SELECT CAST(g.generate_series AS DATE) AS full_date FROM bounds, generate_series(bounds.lo, bounds.hi, INTERVAL 1 DAY) g
)
SELECT 'load' AS stage, 'categories' AS table_name, (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM categories)) AS rows
UNION ALL
SELECT 'load' AS stage, 'suppliers' AS table_name, (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM suppliers)) AS rows
UNION ALL
SELECT 'load' AS stage, 'stores' AS table_name, (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM stores)) AS rows
UNION ALL
SELECT 'load' AS stage, 'customers' AS table_name, (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM customers)) AS rows
UNION ALL
SELECT 'load' AS stage, 'products' AS table_name, (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM products)) AS rows
UNION ALL
SELECT 'load' AS stage, 'sales_transactions' AS table_name, (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM sales_transactions)) AS rows
UNION ALL
SELECT 'load' AS stage, 'sales_details' AS table_name, (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM sales_details)) AS rows
UNION ALL
SELECT 'load' AS stage, 'purchase_orders' AS table_name, (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM purchase_orders)) AS rows
UNION ALL
SELECT 'load' AS stage, 'po_details' AS table_name, (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM po_details)) AS rows
UNION ALL
SELECT 'load' AS stage, 'inventory_movements' AS table_name, (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM inventory_movements)) AS rows
UNION ALL
SELECT 'load' AS stage, 'marketing_campaigns' AS table_name, (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM marketing_campaigns)) AS rows
UNION ALL
SELECT 'build', 'dim_date', (SELECT COUNT(*) FROM days)
UNION ALL
SELECT 'build', 'dim_product', (SELECT COUNT(*) FROM dim_product)
UNION ALL
SELECT 'build', 'dim_customer', (SELECT COUNT(*) FROM dim_customer)
UNION ALL
SELECT 'build', 'dim_store', (SELECT COUNT(*) FROM store_list)
UNION ALL
SELECT 'build', 'dim_supplier', (SELECT COUNT(*) FROM (SELECT DISTINCT supplier_id, supplier_name, city, lead_time_days FROM suppliers))
UNION ALL
SELECT 'build', 'fact_sales', (SELECT COUNT(*) FROM fact_sales)
UNION ALL
SELECT 'build', 'fact_inventory', (SELECT COUNT(*) FROM fact_inventory)
